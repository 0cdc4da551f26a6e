"""Warehouse loading: area and customer dimensions and the transaction fact.

All three are set-based over the accepted batches, which equals applying the batches one by
one in ``batch_id`` order: a customer keeps the values of the last batch that carried it, and
a transaction keeps its delivery from the first batch that could load it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txrisk.functions import cost_if_fraud, event_date, event_ts
from txrisk.functions.columns import high_value
from txrisk.operators.validation import VIOLATIONS_CTE
from txrisk.schemas import FACT_COLUMNS, V_COLUMNS

LOADABLE_COLUMNS = ("customer_id", "amount", "class", "geo_area")


def load_geo_dimension(rows: DataFrame, stored: DataFrame, by_batch: bool = False) -> DataFrame:
    """Stored areas plus every new non-null area name in ``rows``, with new ids.

    Names compare exactly.  New ids follow the stored maximum, numbered in name order; with
    ``by_batch``, areas of earlier batches come first, as if the batches came one by one.  Area
    names form a small set (one row per distinct name, not per transaction), so they are
    numbered in a single window; the stored maximum is a one-row aggregate.
    """
    names = (
        rows.where(F.col("geo_area").isNotNull())
        .groupBy(F.col("geo_area").alias("geo_area_name"))
        .agg((F.min("batch_id") if by_batch else F.lit(0)).alias("_first"))
    )
    new = names.join(stored.select("geo_area_name"), "geo_area_name", "left_anti")
    top = stored.agg(F.coalesce(F.max("geo_area_id"), F.lit(0)).alias("_top"))
    numbered = new.crossJoin(F.broadcast(top)).select(
        (F.col("_top") + F.row_number().over(Window.orderBy("_first", "geo_area_name"))).alias("geo_area_id"),
        "geo_area_name",
    )
    return stored.select("geo_area_id", "geo_area_name").unionByName(numbered)


def latest_customer_values(rows: DataFrame) -> DataFrame:
    """Each customer's (type, age) from the highest batch that carries it."""
    return (
        rows.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.max_by(F.struct("customer_type", "age"), "batch_id").alias("v"))
        .select("customer_id", "v.customer_type", "v.age")
    )


def upsert_customer_dimension(rows: DataFrame, stored: DataFrame) -> DataFrame:
    """Insert new customers and overwrite known ones with their latest batch values (SCD type 1)."""
    latest = latest_customer_values(rows)
    kept = stored.select("customer_id", "customer_type", "age").join(
        latest.select("customer_id"), "customer_id", "left_anti"
    )
    return kept.unionByName(latest)


def loadable_rows(rows: DataFrame) -> DataFrame:
    """Rows with customer, amount, label and area all present; the rest are dropped."""
    cond = F.lit(True)
    for c in LOADABLE_COLUMNS:
        cond = cond & F.col(c).isNotNull()
    return rows.where(cond)


def first_deliveries(rows: DataFrame) -> DataFrame:
    """One row per transaction_id: its delivery from the lowest batch_id.

    Shuffles once on transaction_id; ``row_number() == 1`` plans as a group limit, so each
    task keeps one row per id before and after the shuffle.
    """
    w = Window.partitionBy("transaction_id").orderBy("batch_id")
    return rows.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def derive_fact_columns(rows: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Event time, boolean controls, fraud label and cost columns, in fact column order."""
    return rows.select(
        "transaction_id",
        event_date().alias("transaction_date"),
        event_ts().alias("transaction_ts"),
        "time_seconds",
        "customer_id",
        "geo_area_id",
        F.col("geo_area").alias("geo_area_name"),
        "transaction_type",
        (F.col("is_3ds") == 1).alias("is_3ds"),
        (F.col("is_tokenized") == 1).alias("is_tokenized"),
        "amount",
        *V_COLUMNS,
        "class",
        (F.col("class") == 1).alias("is_fraud"),
        cost_if_fraud().alias("cost_if_fraud"),
        high_value().alias("flag_over_50k"),
        *extra,
    )


def build_fact(rows: DataFrame, dim_geo: DataFrame, loaded_ids: DataFrame | None = None,
               keep_batch: bool = False) -> DataFrame:
    """The transaction fact from accepted rows: drop incomplete rows, keep first deliveries,
    skip ids already in ``loaded_ids``, resolve area ids (an inner many-to-one join on the
    exact name; the area table is small) and derive columns."""
    firsts = first_deliveries(loadable_rows(rows))
    if loaded_ids is not None:
        # Which new ids are loaded already: the new ids are the small side, so the loaded id
        # column is probed (broadcast when small enough) rather than shuffled whole.
        seen = loaded_ids.select("transaction_id").join(
            firsts.select("transaction_id"), "transaction_id", "left_semi")
        firsts = firsts.join(seen, "transaction_id", "left_anti")
    geo = dim_geo.select(F.col("geo_area_name").alias("geo_area"), "geo_area_id")
    extra = ("batch_id",) if keep_batch else ()
    return derive_fact_columns(firsts.join(geo, "geo_area", "inner"), extra).select(
        *FACT_COLUMNS, *extra)


# Reference SQL (DuckDB): accepted rows, dimensions and the fact, as common table expressions.
_FACT_SELECT = ",\n    ".join(
    ["k.transaction_id",
     "DATE '1970-01-01' + CAST((1735689600000000 + CAST(round(k.time_seconds * 1000000) AS BIGINT)) // 86400000000 AS INTEGER) AS transaction_date",
     "TIMESTAMPTZ '2025-01-01 00:00:00+00' + to_microseconds(CAST(round(k.time_seconds * 1000000) AS BIGINT)) AS transaction_ts",
     "k.time_seconds", "k.customer_id", "g.geo_area_id", "k.geo_area AS geo_area_name",
     "k.transaction_type", "(k.is_3ds = 1) AS is_3ds", "(k.is_tokenized = 1) AS is_tokenized",
     "k.amount"]
    + [f"k.{v}" for v in V_COLUMNS]
    + ["k.class", "(k.class = 1) AS is_fraud",
       "CAST(round(k.amount * 4.19, 6) AS DECIMAL(18,6)) AS cost_if_fraud",
       "(k.amount >= 50000) AS flag_over_50k"]
)

LOADED_FACT_CTES = VIOLATIONS_CTE + f""",
accepted AS (
  SELECT DISTINCT batch_id FROM card_txn_raw
  WHERE batch_id NOT IN (SELECT batch_id FROM violations)
),
accepted_raw AS (
  SELECT * FROM card_txn_raw WHERE batch_id IN (SELECT batch_id FROM accepted)
),
new_areas AS (
  SELECT DISTINCT geo_area AS geo_area_name FROM accepted_raw
  WHERE geo_area IS NOT NULL AND geo_area NOT IN (SELECT geo_area_name FROM geo_area_dim)
),
dim_geo AS (
  SELECT geo_area_id, geo_area_name FROM geo_area_dim
  UNION ALL
  SELECT (SELECT coalesce(max(geo_area_id), 0) FROM geo_area_dim)
         + row_number() OVER (ORDER BY geo_area_name) AS geo_area_id, geo_area_name
  FROM new_areas
),
kept AS (
  SELECT * FROM accepted_raw
  WHERE customer_id IS NOT NULL AND amount IS NOT NULL AND class IS NOT NULL AND geo_area IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY batch_id) = 1
),
fact AS (
  SELECT
    {_FACT_SELECT}
  FROM kept k JOIN dim_geo g ON g.geo_area_name = k.geo_area
),
latest_customers AS (
  SELECT customer_id, arg_max(customer_type, batch_id) AS customer_type, arg_max(age, batch_id) AS age
  FROM accepted_raw WHERE customer_id IS NOT NULL GROUP BY customer_id
),
dim_customer AS (
  SELECT customer_id, customer_type, age FROM card_customers
  WHERE customer_id NOT IN (SELECT customer_id FROM latest_customers)
  UNION ALL
  SELECT customer_id, customer_type, age FROM latest_customers
)"""

LOAD_FACT_TRANSACTIONS_SQL = f"WITH {LOADED_FACT_CTES} SELECT * FROM fact"

LOAD_GEO_DIMENSION_SQL = f"WITH {LOADED_FACT_CTES} SELECT * FROM dim_geo"

UPSERT_CUSTOMER_DIMENSION_SQL = f"WITH {LOADED_FACT_CTES} SELECT * FROM dim_customer"

LOAD_WAREHOUSE_SQL = f"""WITH {LOADED_FACT_CTES},
per_batch AS (
  SELECT batch_id, count(*) AS n_rows,
    count(*) FILTER (WHERE customer_id IS NULL OR amount IS NULL OR class IS NULL OR geo_area IS NULL) AS n_incomplete
  FROM card_txn_raw GROUP BY batch_id
),
loaded AS (SELECT batch_id, count(*) AS n_loaded FROM kept GROUP BY batch_id)
SELECT p.batch_id, p.batch_id IN (SELECT batch_id FROM accepted) AS accepted, p.n_rows,
  CASE WHEN p.batch_id IN (SELECT batch_id FROM accepted) THEN p.n_incomplete ELSE 0 END AS n_dropped,
  coalesce(l.n_loaded, 0) AS n_loaded
FROM per_batch p LEFT JOIN loaded l USING (batch_id)"""
