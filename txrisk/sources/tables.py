"""Input tables: one Parquet file or folder per table under an input folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Tables that the card-risk jobs read.
INPUT_TABLES = (
    "card_txn_raw",
    "geo_area_dim",
    "card_customers",
    "score_history",
    "scorer_output",
    "anomaly_rows",
    "alert_requests",
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<folder>/<name>.parquet``.

    Column pruning and filters reach the Parquet scan, so callers select only what they use.
    """
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def table_version(spark: SparkSession, folder: str, name: str) -> tuple[int, int, int]:
    """Bytes, number of files and time of the last change of table ``name``."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/{name}.parquet")
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    summary = files.getContentSummary(path)
    return summary.getLength(), summary.getFileCount(), files.getFileStatus(path).getModificationTime()
