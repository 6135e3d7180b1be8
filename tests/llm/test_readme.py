"""Test that the example in the subpackage's README runs unmodified."""

import re
from pathlib import Path

from riskflow import llm


def test_readme_example_writes_eight_shards_of_packed_sequences(
    spark, small_dir, tokenizer_dir, tmp_path
):
    (example,) = re.findall(
        r"```python\n(.*?)```",
        Path(llm.__file__).with_name("README.md").read_text(),
        re.DOTALL,
    )
    output_dir = str(tmp_path / "shards")
    exec(
        example,
        {
            "spark": spark,
            "data_dir": small_dir,
            "tokenizer_dir": tokenizer_dir,
            "output_dir": output_dir,
        },
    )
    rows = spark.read.parquet(output_dir).collect()
    assert {row.shard for row in rows} == set(range(8))
    assert 0.95 < sum(len(row.ids) for row in rows) / (len(rows) * 4 * 2048) <= 1
