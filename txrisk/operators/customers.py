"""What a customer did before: payments of the last 24 hours, and type and age over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txrisk.operators.loading import LOADED_FACT_CTES

DAY = 86_400_000_000   # microseconds


def customer_velocity(fact: DataFrame, slots_per_day: int = 24) -> DataFrame:
    """Payments of the same customer in the 24 hours before each transaction, their amount, and the
    seconds since the previous one.  Transactions at the same time don't count for each other.

    Work is split by customer and hour, so a customer who makes a tenth of all payments is spread
    over many tasks.  The 24 hours before a moment are the 24 full hours before its hour, plus what
    came earlier within the hour, less what came that early in the hour a day before.  The full
    hours come from a small table of hourly totals; the other two are one running sum over the
    hour's own rows and the negated rows of the day before, moved forward by a day.
    """
    slot = DAY // slots_per_day
    rows = fact.select("transaction_id", "transaction_date", "customer_id", F.col("amount").cast("decimal(38,6)").alias("amount"),
                       F.unix_micros("transaction_ts").alias("at"))
    hour = F.expr(f"(`at` - pmod(`at`, {slot})) div {slot}")   # rounds down before 1970 too
    hourly = rows.groupBy("customer_id", hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").alias("total"), F.max("at").alias("last"))
    by_hour = Window.partitionBy("customer_id").orderBy("hour")
    day_before = by_hour.rangeBetween(-slots_per_day, -1)
    hourly = hourly.select(
        "customer_id", "hour", F.coalesce(F.sum("n").over(day_before), F.lit(0)).alias("n"),
        F.coalesce(F.sum("total").over(day_before), F.lit(0)).alias("total"),
        F.max("last").over(by_hour.rowsBetween(Window.unboundedPreceding, -1)).alias("last"))

    moved = F.explode(F.array(F.struct(F.lit(1).alias("sign"), F.col("at")), F.struct(F.lit(-1).alias("sign"), (F.col("at") + DAY).alias("at"))))
    signed = rows.withColumn("m", moved).select(
        "transaction_id", "transaction_date", "customer_id", "m.at", "m.sign", (F.col("amount") * F.col("m.sign")).alias("signed"))
    earlier = Window.partitionBy("customer_id", "hour").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    found = signed.withColumn("hour", hour).join(hourly, ["customer_id", "hour"]).select(
        "transaction_id", "transaction_date", "customer_id", "sign", "at",
        (F.col("n") + F.coalesce(F.sum("sign").over(earlier), F.lit(0))).alias("n_prior_24h"),
        (F.col("total") + F.coalesce(F.sum("signed").over(earlier), F.lit(0))).cast("decimal(38,6)").alias("amount_prior_24h"),
        F.coalesce(F.max(F.when(F.col("sign") == 1, F.col("at"))).over(earlier), "last").alias("previous"))
    return found.where("sign = 1").select(
        "transaction_id", "transaction_date", "customer_id", "n_prior_24h", "amount_prior_24h",
        ((F.col("at") - F.col("previous")) / 1_000_000).alias("seconds_since_previous"))


def start_history(stored: DataFrame) -> DataFrame:
    """The history of stored customers: one open period each, from before the first batch."""
    never = F.lit(None).cast("long")
    return stored.select("customer_id", F.lit(1).alias("period"), "customer_type", "age", never.alias("from_batch"), never.alias("to_batch"))


def extend_history(history: DataFrame, rows: DataFrame) -> DataFrame:
    """``history`` after the batches in ``rows``, which are later than those it holds.

    A customer's period ends with the first batch that brings another type or age.  Each batch has
    one pair per customer, so a customer counts once per batch however many rows there are.
    """
    batches = rows.where("customer_id is not null").groupBy("customer_id", "batch_id").agg(
        F.min(F.struct("customer_type", "age")).alias("now"))
    open_periods = history.where("to_batch is null")
    steps = open_periods.select("customer_id", F.col("from_batch").alias("batch_id"), F.struct("customer_type", "age").alias("now"), "period")
    steps = steps.unionByName(batches, allowMissingColumns=True)
    # A stored period comes first; its batch may be null.
    order = Window.partitionBy("customer_id").orderBy(F.col("period").isNull(), "batch_id")
    changed = steps.withColumns({"before": F.lag("now").over(order), "place": F.row_number().over(order)}).where(
        (F.col("place") == 1) | ~F.col("now").eqNullSafe(F.col("before")))
    first = F.coalesce(F.first("period").over(order.rowsBetween(Window.unboundedPreceding, 0)), F.lit(1))
    periods = changed.select("customer_id", (first + F.row_number().over(order) - 1).alias("period"), "now.customer_type", "now.age",
                             F.col("batch_id").alias("from_batch"), F.lead("batch_id").over(order).alias("to_batch"))
    return history.where("to_batch is not null").unionByName(periods)


# Reference SQL (DuckDB).
CUSTOMER_VELOCITY_SQL = f"""WITH {LOADED_FACT_CTES}
SELECT transaction_id, transaction_date, customer_id, count(*) OVER prior AS n_prior_24h,
  CAST(coalesce(sum(amount) OVER prior, 0) AS DECIMAL(38,6)) AS amount_prior_24h,
  (epoch_us(transaction_ts) - max(epoch_us(transaction_ts)) OVER ever) / 1000000.0 AS seconds_since_previous
FROM fact
WINDOW prior AS (PARTITION BY customer_id ORDER BY epoch_us(transaction_ts) RANGE BETWEEN 86400000000 PRECEDING AND 1 PRECEDING),
  ever AS (PARTITION BY customer_id ORDER BY epoch_us(transaction_ts) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""

CUSTOMER_HISTORY_SQL = f"""WITH {LOADED_FACT_CTES},
steps AS (
  SELECT customer_id, CAST(NULL AS BIGINT) AS batch_id, customer_type, age FROM card_customers
  UNION ALL
  SELECT DISTINCT customer_id, batch_id, customer_type, age FROM accepted_raw WHERE customer_id IS NOT NULL
),
changed AS (
  SELECT * FROM steps
  WINDOW w AS (PARTITION BY customer_id ORDER BY batch_id NULLS FIRST)
  QUALIFY row_number() OVER w = 1 OR customer_type IS DISTINCT FROM lag(customer_type) OVER w OR age IS DISTINCT FROM lag(age) OVER w
)
SELECT customer_id, CAST(row_number() OVER w AS INTEGER) AS period, customer_type, age, batch_id AS from_batch,
  lead(batch_id) OVER w AS to_batch
FROM changed WINDOW w AS (PARTITION BY customer_id ORDER BY batch_id NULLS FIRST)"""
