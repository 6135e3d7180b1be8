"""Tests that the README example runs as written."""

import re
from pathlib import Path


def test_readme_example_scores_every_key(spark, small_dir, tmp_path):
    (example,) = re.findall(
        r"```python\n(.*?)```",
        (Path(__file__).parents[1] / "README.md").read_text(),
        re.DOTALL,
    )
    namespace = {"spark": spark, "data_dir": small_dir, "work_dir": str(tmp_path)}
    exec(example, namespace)
    predictions = [row.prediction for row in namespace["scores"].collect()]
    assert len(predictions) == namespace["labels"].count()
    assert {0, 1} <= set(predictions)
