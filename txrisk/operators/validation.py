"""Batch validation: the staging, dimension and fact rules a delivered batch must satisfy.

A batch breaking any rule is rejected whole.  Values compare exactly (no trimming or case
folding) and a null passes a rule unless the rule says otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.config import AGE_MAX, AGE_MIN, CUSTOMER_TYPES, TRANSACTION_TYPES

def _has_customer():
    return F.col("customer_id").isNotNull()


def is_loadable():
    """All fields that a fact row needs are present."""
    return (
        F.col("customer_id").isNotNull()
        & F.col("amount").isNotNull()
        & F.col("class").isNotNull()
        & F.col("geo_area").isNotNull()
    )


def row_rules() -> dict:
    """Row-level rules: name -> condition marking a row as breaking the rule."""
    has_customer, loadable = _has_customer(), is_loadable()
    return {
        "class_value": ~F.col("class").isin(0, 1),
        "control_value": ~F.col("is_3ds").isin(0, 1) | ~F.col("is_tokenized").isin(0, 1),
        "type_value": ~F.col("transaction_type").isin(*TRANSACTION_TYPES),
        "customer_type_value": has_customer
        & (F.col("customer_type").isNull() | ~F.col("customer_type").isin(*CUSTOMER_TYPES)),
        "age_value": has_customer
        & (F.col("age").isNull() | ~F.col("age").between(AGE_MIN, AGE_MAX)),
        "time_missing": loadable & F.col("time_seconds").isNull(),
        "type_missing": loadable & F.col("transaction_type").isNull(),
        "control_missing": loadable & (F.col("is_3ds").isNull() | F.col("is_tokenized").isNull()),
        "amount_negative": loadable & (F.col("amount") < 0),
    }


def conflicting_customers(raw: DataFrame) -> DataFrame:
    """Customers showing two or more distinct (type, age) pairs inside one batch.

    Pairs are counted first per (batch, customer, type, age), which Spark combines map-side,
    so a customer holding a large share of the rows never lands whole in one task.
    """
    pairs = (
        raw.where(_has_customer())
        .groupBy("batch_id", "customer_id", "customer_type", "age")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        pairs.groupBy("batch_id", "customer_id")
        .agg(F.count(F.lit(1)).alias("n_pairs"), F.sum("n").alias("n_rows"))
        .where(F.col("n_pairs") >= 2)
        .select("batch_id", "customer_id", "n_pairs", F.col("n_rows").cast("long"))
    )


def batch_rule_counts(raw: DataFrame) -> DataFrame:
    """One row per batch: its row count, rows lacking a loadable field, and rows breaking each
    rule (``customer_conflict`` included), all from one aggregate plus the conflict check."""
    rules = row_rules()
    counts = raw.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(~is_loadable()).alias("n_incomplete"),
        *[F.count_if(F.coalesce(cond, F.lit(False))).alias(name) for name, cond in rules.items()],
    )
    conflict = conflicting_customers(raw).groupBy("batch_id").agg(
        F.sum("n_rows").alias("customer_conflict"))
    return counts.join(conflict, "batch_id", "left").na.fill(0, ["customer_conflict"])


RULE_NAMES = ["class_value", "control_value", "type_value", "customer_type_value", "age_value",
              "time_missing", "type_missing", "control_missing", "amount_negative",
              "customer_conflict"]


def with_broken_rules(raw: DataFrame) -> DataFrame:
    """``raw`` with ``broken_rules``, the names of all rules that each row breaks.  Every row of a
    customer with several (type, age) pairs in a batch breaks ``customer_conflict``."""
    conflicts = conflicting_customers(raw).select("batch_id", "customer_id", F.lit("customer_conflict").alias("_conflict"))
    broken = [F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in row_rules().items()]
    return raw.join(conflicts, ["batch_id", "customer_id"], "left").select(
        *[raw[c] for c in raw.columns], F.array_compact(F.array(*broken, F.col("_conflict"))).alias("broken_rules"))


def violations_from_counts(counts: DataFrame) -> DataFrame:
    """Long form of :func:`batch_rule_counts`: (batch_id, rule, n_rows) for broken rules."""
    return counts.unpivot("batch_id", RULE_NAMES, "rule", "n_rows").where(
        F.col("n_rows") > 0).select("batch_id", "rule", F.col("n_rows").cast("long"))


def validate_raw_batches(raw: DataFrame) -> DataFrame:
    """One row per (batch_id, broken rule) with the number of the batch's rows breaking it."""
    return violations_from_counts(batch_rule_counts(raw))


def accepted_batches(raw: DataFrame, violations: DataFrame | None = None) -> DataFrame:
    """Batch ids of ``raw`` with no broken rule."""
    if violations is None:
        violations = validate_raw_batches(raw)
    return raw.select("batch_id").distinct().join(
        violations.select("batch_id").distinct(), "batch_id", "left_anti"
    )


def accepted_rows(raw: DataFrame, violations: DataFrame | None = None) -> DataFrame:
    """Rows of ``raw`` belonging to accepted batches (the batch table is small; AQE broadcasts it)."""
    return raw.join(accepted_batches(raw, violations), "batch_id", "left_semi")


# Reference SQL (DuckDB) over the input tables.
_RULE_SQL = {
    "class_value": "class NOT IN (0, 1)",
    "control_value": "is_3ds NOT IN (0, 1) OR is_tokenized NOT IN (0, 1)",
    "type_value": "transaction_type NOT IN ('B2C', 'B2B')",
    "customer_type_value": "customer_id IS NOT NULL AND (customer_type IS NULL OR customer_type NOT IN ('EXPAT', 'LOCAL'))",
    "age_value": "customer_id IS NOT NULL AND (age IS NULL OR age < 0 OR age > 120)",
    "time_missing": "customer_id IS NOT NULL AND amount IS NOT NULL AND class IS NOT NULL AND geo_area IS NOT NULL AND time_seconds IS NULL",
    "type_missing": "customer_id IS NOT NULL AND amount IS NOT NULL AND class IS NOT NULL AND geo_area IS NOT NULL AND transaction_type IS NULL",
    "control_missing": "customer_id IS NOT NULL AND amount IS NOT NULL AND class IS NOT NULL AND geo_area IS NOT NULL AND (is_3ds IS NULL OR is_tokenized IS NULL)",
    "amount_negative": "customer_id IS NOT NULL AND amount IS NOT NULL AND class IS NOT NULL AND geo_area IS NOT NULL AND amount < 0",
}

ROW_IS_FAULTY_SQL = "(" + " OR ".join(f"coalesce(({cond}), false)" for cond in _RULE_SQL.values()) + ")"

CONFLICTING_CUSTOMERS_CTE = """
conflict_pairs AS (
  SELECT batch_id, customer_id, customer_type, age, count(*) AS n
  FROM card_txn_raw WHERE customer_id IS NOT NULL
  GROUP BY batch_id, customer_id, customer_type, age
),
conflicting AS (
  SELECT batch_id, customer_id, count(*) AS n_pairs, CAST(sum(n) AS BIGINT) AS n_rows
  FROM conflict_pairs GROUP BY batch_id, customer_id HAVING count(*) >= 2
)"""

CONFLICTING_CUSTOMERS_SQL = f"WITH {CONFLICTING_CUSTOMERS_CTE} SELECT * FROM conflicting"

VIOLATIONS_CTE = CONFLICTING_CUSTOMERS_CTE + ",\nviolations AS (\n" + "\n  UNION ALL\n".join(
    f"  SELECT batch_id, '{name}' AS rule, count(*) AS n_rows FROM card_txn_raw "
    f"WHERE coalesce(({cond}), false) GROUP BY batch_id"
    for name, cond in _RULE_SQL.items()
) + """
  UNION ALL
  SELECT batch_id, 'customer_conflict' AS rule, CAST(sum(n_rows) AS BIGINT) FROM conflicting GROUP BY batch_id
)"""

VALIDATE_RAW_BATCHES_SQL = f"WITH {VIOLATIONS_CTE} SELECT batch_id, rule, CAST(n_rows AS BIGINT) AS n_rows FROM violations"
