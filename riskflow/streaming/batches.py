"""A ``foreachBatch`` wrapper that gives each micro-batch a ``WriteStep`` for idempotent writes."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from riskflow.sources.documents import exists, read_document, write_document
from riskflow.sources.versioned import WriteStep


def for_each_batch(
    stream: DataFrame,
    handler: Callable[[DataFrame, WriteStep], None],
    checkpoint: str,
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that processes the available data and stops, or triggers every ``interval`` (e.g. "1 minute").

    On restart, Spark replays the unfinished batch with the same batch ID. Writes that use the given
    step are applied once per table. The writer ID is stored in the checkpoint, so a query with a new
    checkpoint, whose batch IDs restart at 0, is not mistaken for a replay of the previous query.
    """
    spark = stream.sparkSession
    writer_id_path = f"{checkpoint}/writer.json"
    if not exists(spark, writer_id_path):
        write_document(spark, writer_id_path, uuid.uuid4().hex)
    writer_id = read_document(spark, writer_id_path)

    return (
        stream.writeStream.foreachBatch(
            lambda batch, batch_id: handler(batch, WriteStep(writer_id, batch_id))
        )
        .outputMode(output_mode)
        .option("checkpointLocation", f"{checkpoint}/progress")
        .trigger(
            **({"processingTime": interval} if interval else {"availableNow": True})
        )
        .start()
    )
