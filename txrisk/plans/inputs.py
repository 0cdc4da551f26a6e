"""Frames over one input folder: the raw tables and the warehouse loaded from them.

Reports read a warehouse loaded from the folder's raw batches (date-partitioned Parquet), not
a recomputation from raw rows.  The warehouse is built once per input folder under the work
folder and brought up to date incrementally: only batches it has not seen are loaded.
"""

from __future__ import annotations

import hashlib
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.operators import validation
from txrisk.session import work_root
from txrisk.sources.tables import read_table, table_version
from txrisk.sources.warehouse import Warehouse

LOADED_TABLES = ("card_txn_raw", "geo_area_dim", "card_customers", "score_history")
_CURRENT: dict[tuple[str, str], tuple[Warehouse, list]] = {}


def loaded_warehouse(spark: SparkSession, folder: str) -> Warehouse:
    """The warehouse of ``folder``'s raw batches, loading any batch it has not seen yet.

    The published state is reused as long as the input files stay as they are.  Everything is
    loaded anew if a stored dimension changed or a loaded batch got more rows.  The newest
    stored score per transaction is materialized at the same time (date-partitioned), so
    reports join to it instead of ranking the whole score history each time.
    """
    from txrisk.operators.views import newest_scores
    from txrisk.plans.loading_jobs import changed_batches, load_new_batches

    root = work_root(spark)
    key = (root, folder.rstrip("/"))
    versions = [table_version(spark, folder, name) for name in LOADED_TABLES]
    if key not in _CURRENT or _CURRENT[key][1] != versions:
        name = hashlib.sha1(key[1].encode()).hexdigest()[:16]
        wh = Warehouse(spark, f"{root}/txrisk/loaded/{name}")
        raw, dimensions = read_table(spark, folder, "card_txn_raw"), [list(v) for v in versions[1:3]]
        if not wh.is_new() and (wh.state()["meta"].get("dimensions") != dimensions or changed_batches(wh, raw)):
            wh.start_over()
        load_new_batches(wh, raw, read_table(spark, folder, "geo_area_dim"),
                         read_table(spark, folder, "card_customers"), meta={"dimensions": dimensions})
        latest = wh.stage("latest_scores", newest_scores(read_table(spark, folder, "score_history")))
        wh.publish(tables={"latest_scores": latest})
        _CURRENT[key] = wh, versions
    return _CURRENT[key][0]


class Inputs:
    """The input tables of a folder and its loaded warehouse.

    Each frame is built once per instance, so one query that needs the fact in several places
    plans it once.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    @cached_property
    def raw(self) -> DataFrame:
        return self.table("card_txn_raw")

    @cached_property
    def violations(self) -> DataFrame:
        return validation.validate_raw_batches(self.raw)

    @cached_property
    def warehouse(self) -> Warehouse:
        return loaded_warehouse(self.spark, self.folder)

    @cached_property
    def accepted_rows(self) -> DataFrame:
        """Raw rows of the batches the load accepted (a pushed-down batch filter)."""
        report = self.warehouse.read("batch_report")
        accepted = [r["batch_id"] for r in report.where("accepted").select("batch_id").collect()]
        return self.raw.where(F.col("batch_id").isin(accepted))

    @cached_property
    def dim_geo(self) -> DataFrame:
        return self.warehouse.read("dim_geo_area")

    @cached_property
    def dim_customer(self) -> DataFrame:
        return self.warehouse.read("dim_customer")

    @cached_property
    def fact(self) -> DataFrame:
        return self.warehouse.read("fact_transactions")

    @cached_property
    def scores(self) -> DataFrame:
        return self.table("score_history")

    @cached_property
    def latest(self) -> DataFrame:
        """Newest stored score per transaction key."""
        return self.warehouse.read("latest_scores")
