"""Column expressions shared by the operators; all run inside Spark's generated code."""

from txrisk.functions.columns import (
    avg_half_up,
    cost_if_fraud,
    event_date,
    event_ts,
    money_sum,
    nan_label,
    rate_pct,
    tf_flag,
)
