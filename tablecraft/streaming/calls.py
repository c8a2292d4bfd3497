"""Incremental ingestion of call-centre exports.

Call records arrive as a series of files (a large export is loaded in parts).
This job treats the landing folder as a stream source: each new file is read
with the declared raw schema, cleaned exactly as the batch job cleans it, and
appended to the cleaned calls table. The checkpoint folder records which files
are done, so a restarted or failed run neither skips nor repeats a file.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from tablecraft.plans.calls import clean_calls
from tablecraft.schemas import CALL_CENTER


def ingest_calls(
    spark: SparkSession,
    landing_dir: str,
    table_dir: str,
    checkpoint_dir: str | None = None,
    once: bool = True,
    max_files_per_batch: int | None = None,
) -> StreamingQuery:
    """Start appending cleaned call records from new Parquet files in ``landing_dir`` to ``table_dir``.

    With ``once`` the query processes every file present and stops
    (``availableNow``); otherwise it keeps watching the folder.
    The files already read are remembered per table, beside it, unless ``checkpoint_dir`` is given.
    """
    reader = spark.readStream.schema(CALL_CENTER)
    if max_files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    cleaned = clean_calls(reader.parquet(landing_dir))
    checkpoint = checkpoint_dir or f"{table_dir.rstrip('/')}.checkpoint"
    writer = (
        cleaned.writeStream.format("parquet")
        .option("path", table_dir)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")
    return writer.start()
