"""Session helpers: the shared work folder and run folders for jobs that write."""

from __future__ import annotations

import tempfile
import uuid

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def work_root(spark: SparkSession) -> str:
    """The shared folder that jobs write to: the session's checkpoint folder.

    On a cluster ``spark.checkpoint.dir`` must name shared storage; jobs refuse to run without
    it.  In local mode, where it is often unset, a fresh folder is made and set.
    """
    sc = spark.sparkContext
    folder = sc.getCheckpointDir()
    if not folder:
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if not folder:
            if not sc.master.startswith("local"):
                raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
            folder = tempfile.mkdtemp(prefix="txrisk-")
        sc.setCheckpointDir(folder)
        folder = sc.getCheckpointDir()
    return folder.rstrip("/")


def lasting_root(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names, the same in every session; Spark gives each
    session its own subfolder for the rest.  Unset, nothing outlasts the session."""
    return (spark.sparkContext.getConf().get("spark.checkpoint.dir") or work_root(spark)).rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder no earlier run has used, under the work root."""
    return f"{work_root(spark)}/txrisk/{job}-{uuid.uuid4().hex[:12]}"


def checkpointed(df):
    """``df`` written to the session's checkpoint folder, cutting its lineage (survives the loss
    of executors, unlike a local checkpoint)."""
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)


def small_table(spark: SparkSession, rows: list[tuple], schema: StructType) -> DataFrame:
    """A few rows as a table that is part of the plan: reading it starts no Python process, and
    Spark leaves out what an empty one makes superfluous."""
    named = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(named, to_arrow_schema(schema)), schema)


TARGET_PARTITION_BYTES = 128 * 1024 * 1024


def scale_settings(input_bytes: int, total_cores: int) -> dict[str, str]:
    """Session settings sized for the input: about 128 MB per scan split and per shuffle
    partition (at least two waves of tasks), adaptive execution with skew-join splitting, and
    broadcasts only below Spark's size threshold.

    Apply with ``SparkSession.builder.config(map=scale_settings(...))`` before the session
    starts; the jobs themselves never change session settings.
    """
    shuffle = max(2 * total_cores, -(-input_bytes // TARGET_PARTITION_BYTES))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(TARGET_PARTITION_BYTES),
        "spark.sql.files.maxPartitionBytes": str(TARGET_PARTITION_BYTES),
        "spark.sql.shuffle.partitions": str(shuffle),
        "spark.sql.autoBroadcastJoinThreshold": str(64 * 1024 * 1024),
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.parquet.filterPushdown": "true",
    }
