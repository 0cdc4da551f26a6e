"""The warehouse: Parquet tables published through a versioned manifest.

Each table is a list of segments, folders of Parquet files (date-partitioned for the
transaction tables).  A job first writes new segments to fresh folders, then publishes one new
manifest version naming them; readers only see what a manifest names.  A job that stops before
publishing leaves nothing visible, and a rerun starts from the last published version.  One
writer at a time is assumed.

A date whose rows moved to a newer segment is recorded in the manifest: the older segment is read
without that date, so no published file is ever rewritten in place.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txrisk import schemas
from txrisk.session import small_table

# name -> (schema, partition column or None)
TABLES: dict[str, tuple[T.StructType, str | None]] = {
    "dim_geo_area": (schemas.DIM_GEO, None),
    "dim_customer": (schemas.DIM_CUSTOMER, None),
    "fact_transactions": (schemas.FACT, "transaction_date"),
    "model_scores": (schemas.MODEL_SCORES, "transaction_date"),
    "latest_scores": (schemas.MODEL_SCORES, "transaction_date"),
    "anomaly_scores": (schemas.ANOMALY_SCORES, "transaction_date"),
    "alerts": (schemas.ALERTS, "transaction_date"),
    "batch_report": (T.StructType([
        T.StructField("batch_id", T.LongType()), T.StructField("accepted", T.BooleanType()),
        T.StructField("n_rows", T.LongType()), T.StructField("n_dropped", T.LongType()),
        T.StructField("n_loaded", T.LongType())]), None),
    "batch_rejections": (T.StructType([
        T.StructField("batch_id", T.LongType()), T.StructField("rule", T.StringType()),
        T.StructField("n_rows", T.LongType())]), None),
    "recovery_report": (T.StructType([
        T.StructField("batch_id", T.LongType()), T.StructField("n_rows", T.LongType()),
        T.StructField("n_quarantined", T.LongType()), T.StructField("n_dropped", T.LongType()),
        T.StructField("n_loaded", T.LongType())]), None),
    "deployments": (schemas.DEPLOYMENTS, None),
    "daily_state": (T.StructType([
        T.StructField("transaction_date", T.DateType()), T.StructField("n_tx", T.LongType()),
        T.StructField("n_fraud", T.LongType()), T.StructField("sum_amount", T.DecimalType(38, 6)),
        T.StructField("sum_fraud_amount", T.DecimalType(38, 6))]), None),
    "investigation_queue": (T.StructType([
        T.StructField("queue_rank", T.IntegerType()), T.StructField("transaction_id", T.LongType()),
        T.StructField("transaction_date", T.DateType()), T.StructField("risk_score", T.DoubleType()),
        T.StructField("expected_loss_aed", T.DoubleType()), T.StructField("model_version", T.StringType()),
        T.StructField("scored_at", T.TimestampType())]), None),
    "score_calibration": (schemas.SCORE_CALIBRATION, None),
    "customer_history": (schemas.CUSTOMER_HISTORY, None),
    "quarantine": (T.StructType([
        T.StructField("source", T.StringType()), T.StructField("reason", T.StringType()),
        T.StructField("row", T.StringType())]), None),
}


MANIFEST = T.StructType([T.StructField("manifest", T.StringType())])

# Names of the segments that this process wrote; only their files may be removed again.
WRITTEN_HERE: set[str] = set()


def _empty_state() -> dict:
    return {"version": 0, "tables": {name: [] for name in TABLES}, "batches": [], "meta": {}}


class Warehouse:
    """Tables under ``root``; see the module docstring for the publishing protocol."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._state: dict | None = None

    # -- manifest -------------------------------------------------------------------------
    def state(self, refresh: bool = False) -> dict:
        """The latest published manifest (an empty warehouse when none exists)."""
        if self._state is None or refresh:
            self._state = self._read_manifest()
        return self._state

    def _read_manifest(self) -> dict:
        try:
            versions = self.spark.read.parquet(f"{self.root}/_manifest")
        except Exception as err:   # no manifest folder yet: a new warehouse
            if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
                return _empty_state()
            raise
        latest = versions.orderBy(F.desc("version")).limit(1).collect()
        if not latest:
            return _empty_state()
        state = json.loads(latest[0]["manifest"])
        for name in TABLES:
            state["tables"].setdefault(name, [])
        return state

    def is_new(self) -> bool:
        return self.state()["version"] == 0

    def publish(self, tables: dict[str, list[dict]] | None = None,
                appends: dict[str, list[dict]] | None = None,
                batches: list[int] | None = None, meta: dict | None = None) -> dict:
        """Publish a new version: replace or extend table segment lists, record batches."""
        state = json.loads(json.dumps(self.state()))
        for name, segs in (tables or {}).items():
            state["tables"][name] = segs
        for name, segs in (appends or {}).items():
            state["tables"][name] = state["tables"][name] + segs
        if batches:
            state["batches"] = sorted(set(state["batches"]) | {int(b) for b in batches})
        state["meta"].update(meta or {})
        state["version"] += 1
        text = json.dumps(state, sort_keys=True)
        (
            small_table(self.spark, [(text,)], MANIFEST)
            .coalesce(1)
            .write.mode("errorifexists")
            .parquet(f"{self.root}/_manifest/version={state['version']:010d}")
        )
        self._state = state
        return state

    def start_over(self) -> None:
        """Publish a version without tables and batches, for a load from the beginning."""
        self._state = {**_empty_state(), "version": self.state()["version"]}
        self.publish()

    def branch(self, root: str) -> Warehouse:
        """A new warehouse at ``root`` that starts with the tables and batches of this one.

        It names the same files, which are never changed, so nothing is copied and neither sees
        what the other publishes later.  What streams have noted here does not carry over.
        """
        made = Warehouse(self.spark, root)
        made.publish(tables=self.state()["tables"], batches=self.state()["batches"])
        return made

    # -- tables ---------------------------------------------------------------------------
    def stage(self, name: str, df: DataFrame, extra: tuple[str, ...] = ()) -> list[dict]:
        """Write ``df`` as a new, unpublished segment of table ``name``; return its entry.  Columns named
        in ``extra`` are written too, but are not part of the table."""
        schema, part = TABLES[name]
        segment = f"seg-{uuid.uuid4().hex}"
        WRITTEN_HERE.add(segment)
        path = f"{self.root}/tables/{name}/{segment}"
        out = df.select(*[f.name for f in schema.fields], *extra)
        if part:
            # Rows of one date meet, so that the number of files follows the size of the data and
            # not the number of tasks; adaptive execution splits large dates over several tasks.
            # Sorting by customer and time gives tight min/max statistics for skipping.
            order = [part] + [c for c in ("customer_id", "transaction_ts", "transaction_id")
                              if c in out.columns]
            out.hint("rebalance", part).sortWithinPartitions(*order).write.partitionBy(part).parquet(path)
        else:
            out.write.parquet(path)
        return [{"path": path, "drop_dates": []}]

    def read_segment(self, name: str, seg: dict) -> DataFrame:
        """The rows of one segment of table ``name``, in the table's column order."""
        schema, part = TABLES[name]
        df = self.spark.read.schema(schema).parquet(seg["path"])
        if seg.get("drop_dates"):
            df = df.where(~F.col(part).cast("string").isin(*seg["drop_dates"]))
        return df.select(*[f.name for f in schema.fields])

    def read(self, name: str) -> DataFrame:
        """The published rows of table ``name``: the union of its segments."""
        schema, _ = TABLES[name]
        segs = self.state()["tables"][name]
        if not segs:
            return small_table(self.spark, [], schema)
        frames = [self.read_segment(name, s) for s in segs]
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        return out

    def segments(self, name: str) -> list[dict]:
        return [dict(s) for s in self.state()["tables"][name]]
