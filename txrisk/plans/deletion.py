"""Deleting transactions or a customer for good, with all rows that refer to them.

The dates that hold such rows are rewritten without them and published as one new version.  Then
the replaced files go, those of earlier versions and of stopped jobs included.  Files are removed
only if this process wrote them; :func:`files_with` lists what remains from earlier runs, for
whoever owns the storage.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txrisk.operators import views
from txrisk.plans.stored import store_warehouse
from txrisk.schemas import TXN_KEY
from txrisk.session import checkpointed, new_run_dir
from txrisk.sources.warehouse import TABLES, WRITTEN_HERE, Warehouse

TRANSACTION_TABLES = ("fact_transactions", "model_scores", "anomaly_scores", "alerts")
FILE = ["segment", "part"]


def _path(wh: Warehouse, *names: str):
    return wh.spark._jvm.org.apache.hadoop.fs.Path("/".join([wh.root, "tables", *[n for n in names if n]]))


def rows_on_disk(wh: Warehouse, name: str) -> DataFrame:
    """Every row that any file of table ``name`` holds, of whatever version, with its ``segment``
    and ``part`` (the folder of its date)."""
    schema, part = TABLES[name]
    path = _path(wh, name)
    if not path.getFileSystem(wh.spark._jsc.hadoopConfiguration()).exists(path):
        return wh.spark.createDataFrame([], schema).withColumns({c: F.lit("") for c in FILE})
    stored = T.StructType([f for f in schema.fields if f.name != part])
    rows = wh.spark.read.schema(stored).option("recursiveFileLookup", "true").parquet(path.toString())
    file = F.col("_metadata.file_path")
    rows = rows.withColumns({"segment": F.regexp_extract(file, "/(seg-[0-9a-f]+)/", 1),
                             "part": F.regexp_extract(file, f"/({part}=[^/]+)/", 1) if part else F.lit("")})
    if part:
        rows = rows.withColumn(part, F.substring_index("part", "=", -1).try_cast("date"))
    return rows


def files_with(wh: Warehouse, name: str, gone: DataFrame, keys: list[str]) -> list[tuple[str, str]]:
    """(segment, part) of all folders of table ``name`` that hold a row whose ``keys`` are in ``gone``:
    at most one per segment and date."""
    found = rows_on_disk(wh, name).join(gone.select(*keys), keys, "left_semi").select(*FILE).distinct()
    return sorted(tuple(r) for r in found.collect())


def _rewritten(wh: Warehouse, name: str, gone: DataFrame, keys: list[str],
               files: list[tuple[str, str]]) -> tuple[list[dict], dict[str, list[str]]]:
    """The segments of table ``name`` after its visible rows in ``files`` moved to new ones, but for
    those in ``gone``, and what streams have read by then.

    Rows of segments that the same streams have read share a new segment, which counts as read.
    """
    _, part = TABLES[name]
    meta, kept, moved = wh.state()["meta"], [], {}
    for segment in wh.segments(name):
        parts = {p.partition("=")[2] for s, p in files if segment["path"].endswith(s)}
        dates = sorted(parts - set(segment["drop_dates"]))
        if dates:
            rows = wh.read_segment(name, segment)
            readers = tuple(k for k, v in meta.items() if isinstance(v, list) and segment["path"] in v)
            moved.setdefault(readers, []).append(rows.where(F.col(part).cast("string").isin(dates)) if part else rows)
        if part or not dates:
            kept.append({**segment, "drop_dates": sorted({*segment["drop_dates"], *dates})})
    read = {}
    for readers, frames in moved.items():
        rows = reduce(DataFrame.unionByName, frames)
        new = wh.stage(name, rows.join(gone.select(*keys), keys, "left_anti"))
        kept += new
        for reader in readers:
            read[reader] = read.get(reader, meta[reader]) + [new[0]["path"]]
    return kept, read


def _processed_totals(wh: Warehouse) -> DataFrame:
    """Daily totals of the fact segments that the daily monitoring has read."""
    read = wh.state()["meta"].get("daily_state", [])
    rows = [wh.read_segment("fact_transactions", s) for s in wh.segments("fact_transactions") if s["path"] in read]
    return views.daily_totals(reduce(DataFrame.unionByName, rows, wh.read("fact_transactions").limit(0)))


def _delete(wh: Warehouse, chosen: Column, people: DataFrame | None = None) -> DataFrame:
    """Delete the fact rows that ``chosen`` holds for, everything that refers to them and the
    customers in ``people``; rows deleted and left per table."""
    spark = wh.spark
    wh.state(refresh=True)
    if any(not s["path"].startswith(f"{wh.root}/") for name in TABLES for s in wh.segments(name)):
        raise ValueError(f"{wh.root} shares files with another warehouse, where the rows would remain")
    # Written down first: the files that tell which rows to delete go as well.
    gone = checkpointed(wh.read("fact_transactions").where(chosen).select(*TXN_KEY))
    hidden = checkpointed(rows_on_disk(wh, "fact_transactions").where(chosen).select(*TXN_KEY).distinct())
    plan = {name: (gone, hidden, TXN_KEY) for name in (*TRANSACTION_TABLES, "latest_scores")}
    if people is not None:
        plan |= {name: (people, people, ["customer_id"]) for name in ("dim_customer", "customer_history")}
    reported = [*TRANSACTION_TABLES, *(["dim_customer"] if people is not None else [])]
    before = {name: wh.read(name).count() for name in reported}

    # A refused row is kept as text; it names its transaction or its customer.
    refused = rows_on_disk(wh, "quarantine").select("row", *FILE)
    named = F.get_json_object("row", "$.transaction_id").cast("long")
    bad = refused.join(hidden.select(F.col("transaction_id").alias("id")), named == F.col("id"), "left_semi")
    if people is not None:
        bad = bad.unionByName(refused.join(people, F.get_json_object("row", "$.customer_id").cast("long") == F.col("customer_id"), "left_semi"))
    plan["quarantine"] = (texts := checkpointed(bad.select("row").distinct()), texts, ["row"])

    tables, meta, files = {}, {}, {}
    for name, (visible, everywhere, keys) in plan.items():
        files[name] = files_with(wh, name, everywhere, keys)
        if files[name]:
            tables[name], read = _rewritten(wh, name, visible, keys, files[name])
            meta |= read
    stale = {"daily_state", "investigation_queue"} & {n for n in TABLES if wh.segments(n)} if tables else set()
    wh.publish(tables=tables, meta=meta)
    if "daily_state" in stale:
        wh.publish(tables={"daily_state": wh.stage("daily_state", _processed_totals(wh))})
    if "investigation_queue" in stale:
        files["investigation_queue"] = files_with(wh, "investigation_queue", hidden, TXN_KEY)
        queue = views.investigation_queue(views.expected_loss(*map(wh.read, ("fact_transactions", "model_scores", "latest_scores"))))
        wh.publish(tables={"investigation_queue": wh.stage("investigation_queue", queue)})

    storage = _path(wh).getFileSystem(spark._jsc.hadoopConfiguration())
    for name, folders in files.items():
        for segment, part in folders:
            if segment in WRITTEN_HERE:
                storage.delete(_path(wh, name, segment, part), True)
    after = {name: wh.read(name).count() for name in reported}
    return spark.createDataFrame([(n, before[n] - after[n], after[n]) for n in reported],
                                 "table_name string, n_deleted long, n_remaining long")


def purge_date(wh: Warehouse, day: dt.date) -> DataFrame:
    """Delete the fact rows of ``day`` and, cascading, their scores, anomaly rows and alerts.

    Rows of that date that point to no deleted fact row stay, as do the dimensions.
    """
    return _delete(wh, F.col("transaction_date") == F.lit(day))


def busiest_customer(wh: Warehouse) -> int | None:
    """The customer with the most transactions, the lowest id on a tie."""
    counts = wh.read("fact_transactions").groupBy("customer_id").count()
    first = counts.orderBy(F.desc("count"), "customer_id").first()
    return first and first["customer_id"]


def delete_customer(wh: Warehouse, customer_id: int | None) -> DataFrame:
    """Delete a customer with all transactions, scores, anomaly rows, alerts and refused rows.

    An unknown customer, or none, deletes nothing.
    """
    people = wh.spark.createDataFrame([] if customer_id is None else [(customer_id,)], "customer_id long")
    return _delete(wh, F.coalesce(F.col("customer_id") == F.lit(customer_id).cast("long"), F.lit(False)), people)


def erase_customer(spark: SparkSession, folder: str, customer_id: int | None = None) -> DataFrame:
    """Load ``folder``'s tables into a warehouse, then delete a customer for good (by default the
    one with the most transactions)."""
    wh = store_warehouse(spark, folder, new_run_dir(spark, "erasure"))
    return delete_customer(wh, busiest_customer(wh) if customer_id is None else customer_id)


def purge_transactions_by_date(spark: SparkSession, folder: str, day: dt.date = dt.date(2025, 1, 5)) -> DataFrame:
    """Load ``folder``'s tables into a warehouse, then purge one date with its dependents."""
    return purge_date(store_warehouse(spark, folder, new_run_dir(spark, "purge")), day)
