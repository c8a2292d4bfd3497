"""Session helpers: shared storage for written tables and a local session builder.

On a cluster the session is created by the deployment and names a shared folder
in ``spark.checkpoint.dir`` (HDFS, S3, ...). Jobs that write tables or cut
lineage put their files there and never in a machine-local temporary folder.
"""

from __future__ import annotations

import os
import re
import tempfile

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """Folder, visible to every executor, where jobs may write tables: the session's ``spark.checkpoint.dir``."""
    return ensure_checkpoint_dir(spark).rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession, prefix: str = "tablecraft-checkpoint-") -> str:
    """The session's checkpoint folder.

    A session on one machine that names none gets a temporary one, through
    ``setCheckpointDir``. On a cluster that would be a different folder on every
    machine, so a cluster session without the setting is an error.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share; tables are written there")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix=prefix))
        folder = spark.sparkContext.getCheckpointDir()
    return folder


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once into the session's checkpoint folder, without its lineage."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def table_path(spark: SparkSession, name: str) -> str:
    """Location of a result table written by this package."""
    return f"{shared_dir(spark)}/tablecraft/{name}"


def command_line_session(app: str = "tablecraft") -> SparkSession:
    """The session of the command line: as ``spark-submit`` configured it, or else one on this machine."""
    submitted = "PYSPARK_GATEWAY_PORT" in os.environ
    return SparkSession.builder.appName(app).getOrCreate() if submitted else local_session(app)


def local_session(app: str = "tablecraft", cores: str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """Session for running jobs on one machine (tests, command line).

    Adaptive execution is on so that shuffles are coalesced and skewed join
    partitions are split at run time. A checkpoint folder is created only when
    the session does not already name one.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark
