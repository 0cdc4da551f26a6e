"""Fixed schemas of the staging rows and the warehouse tables."""

from __future__ import annotations

from pyspark.sql import types as T

V_COLUMNS = [f"v{i}" for i in range(1, 29)]

# The 39 staging columns in their delivered CSV order.
STAGING = T.StructType(
    [T.StructField("time_seconds", T.DoubleType())]
    + [T.StructField(c, T.DoubleType()) for c in V_COLUMNS]
    + [
        T.StructField("amount", T.DecimalType(18, 6)),
        T.StructField("class", T.ShortType()),
        T.StructField("transaction_type", T.StringType()),
        T.StructField("time_days", T.DoubleType()),
        T.StructField("geo_area", T.StringType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("customer_type", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("is_3ds", T.ShortType()),
        T.StructField("is_tokenized", T.ShortType()),
    ]
)
STAGING_COLUMNS = [f.name for f in STAGING.fields]

# Header names of the delivered CSV files, position by position.
STAGING_CSV_HEADER = (
    ["Time"] + [f"V{i}" for i in range(1, 29)]
    + ["Amount", "Class", "transaction_type", "Time_days", "geo_area", "customer_id",
       "customer_type", "age", "is_3DS", "is_tokenized"]
)

# Raw deliveries: identity and batch columns, then the staging columns.
RAW = T.StructType(
    [
        T.StructField("transaction_id", T.LongType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
    + STAGING.fields
)

DIM_GEO = T.StructType([
    T.StructField("geo_area_id", T.LongType()),
    T.StructField("geo_area_name", T.StringType()),
])

DIM_CUSTOMER = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("customer_type", T.StringType()),
    T.StructField("age", T.IntegerType()),
])

FACT = T.StructType(
    [
        T.StructField("transaction_id", T.LongType()),
        T.StructField("transaction_date", T.DateType()),
        T.StructField("transaction_ts", T.TimestampType()),
        T.StructField("time_seconds", T.DoubleType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("geo_area_id", T.LongType()),
        T.StructField("geo_area_name", T.StringType()),
        T.StructField("transaction_type", T.StringType()),
        T.StructField("is_3ds", T.BooleanType()),
        T.StructField("is_tokenized", T.BooleanType()),
        T.StructField("amount", T.DecimalType(18, 6)),
    ]
    + [T.StructField(c, T.DoubleType()) for c in V_COLUMNS]
    + [
        T.StructField("class", T.ShortType()),
        T.StructField("is_fraud", T.BooleanType()),
        T.StructField("cost_if_fraud", T.DecimalType(18, 6)),
        T.StructField("flag_over_50k", T.BooleanType()),
    ]
)
FACT_COLUMNS = [f.name for f in FACT.fields]

MODEL_SCORES = T.StructType([
    T.StructField("transaction_id", T.LongType()),
    T.StructField("transaction_date", T.DateType()),
    T.StructField("model_version", T.StringType()),
    T.StructField("scored_at", T.TimestampType()),
    T.StructField("risk_score", T.DoubleType()),
    T.StructField("threshold_used", T.DoubleType()),
    T.StructField("flag_xgb", T.BooleanType()),
])

ANOMALY_SCORES = T.StructType([
    T.StructField("transaction_id", T.LongType()),
    T.StructField("transaction_date", T.DateType()),
    T.StructField("model_version", T.StringType()),
    T.StructField("scored_at", T.TimestampType()),
    T.StructField("iforest_score", T.DoubleType()),
    T.StructField("iforest_flag", T.BooleanType()),
    T.StructField("lof_flag", T.BooleanType()),
])

ALERTS = T.StructType([
    T.StructField("alert_id", T.LongType()),
    T.StructField("request_id", T.LongType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("transaction_id", T.LongType()),
    T.StructField("transaction_date", T.DateType()),
    T.StructField("alert_type", T.StringType()),
    T.StructField("severity", T.ShortType()),
    T.StructField("details", T.StringType()),
])

# Fraud probability of the scores from ``from_score`` up to the next row's, per model version.
SCORE_CALIBRATION = T.StructType([
    T.StructField("model_version", T.StringType()),
    T.StructField("from_score", T.DoubleType()),
    T.StructField("to_score", T.DoubleType()),
    T.StructField("n_transactions", T.LongType()),
    T.StructField("n_fraud", T.LongType()),
])

CUSTOMER_HISTORY = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("period", T.IntegerType()),
    T.StructField("customer_type", T.StringType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("from_batch", T.LongType()),
    T.StructField("to_batch", T.LongType()),
])

DEPLOYMENTS = T.StructType([
    T.StructField("deployed_at", T.TimestampType()),
    T.StructField("model_version", T.StringType()),
    T.StructField("model_role", T.StringType()),
    T.StructField("path", T.StringType()),
])

TXN_KEY = ["transaction_id", "transaction_date"]
