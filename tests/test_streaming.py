"""Incremental call ingestion gives the same rows as the batch cleaning, file by file."""

import os
import shutil
import tempfile

from tablecraft.plans.calls import clean_calls
from tablecraft.schemas import CALL_CENTER
from tablecraft.streaming import ingest_calls


def test_ingest_matches_batch_cleaning(spark, root_small, root_odd):
    work = tempfile.mkdtemp(prefix="ingest-")
    landing = os.path.join(work, "landing")
    os.makedirs(landing)
    # Two exports land one after the other.
    shutil.copy(os.path.join(root_small, "call_center.parquet"), os.path.join(landing, "part-1.parquet"))
    first = ingest_calls(spark, landing, os.path.join(work, "table"), os.path.join(work, "checkpoint"))
    first.awaitTermination()
    shutil.copy(os.path.join(root_odd, "call_center.parquet"), os.path.join(landing, "part-2.parquet"))
    second = ingest_calls(spark, landing, os.path.join(work, "table"), os.path.join(work, "checkpoint"))
    second.awaitTermination()

    streamed = spark.read.parquet(os.path.join(work, "table"))
    raw = spark.read.schema(CALL_CENTER).parquet(
        os.path.join(root_small, "call_center.parquet"), os.path.join(root_odd, "call_center.parquet")
    )
    batch = clean_calls(raw)
    assert streamed.count() == batch.count()
    assert streamed.exceptAll(batch).count() == 0
    assert batch.exceptAll(streamed).count() == 0
