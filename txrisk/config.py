"""Business constants shared by the operators.

The values are those the risk team decided on: money is in AED, the event clock starts at
2025-01-01 00:00:00 UTC, a missed fraud costs 4.19 times its amount, a false alarm costs 50,
and payments of 50,000 or more are reviewed by hand at 200 each.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass
from decimal import Decimal

# Start of the event clock: staging `time_seconds` counts seconds from here.
BASE_TIME = _dt.datetime(2025, 1, 1, tzinfo=_dt.timezone.utc)
BASE_TIME_MICROS = int(BASE_TIME.timestamp()) * 1_000_000

# Cost model (AED).
FRAUD_COST_MULTIPLIER = Decimal("4.19")   # money lost per unit of a missed fraud's amount
HIGH_VALUE_LIMIT = Decimal("50000")       # at or above: manual review, outside the model
FP_COST = 50                              # review cost of one false alarm
MANUAL_REVIEW_COST = 200                  # review cost of one high-value payment
ANNUAL_VOLUME = 12_000_000                # transactions per year for the projection

# Deployment defaults.
DEPLOYED_THRESHOLD = 0.1621
DEPLOYED_MODEL_VERSION = "xgb_v4"
QUEUE_SIZE = 500
SEED = 42

# Allowed categorical values in staging rows.
TRANSACTION_TYPES = ("B2C", "B2B")
CUSTOMER_TYPES = ("EXPAT", "LOCAL")
AGE_MIN, AGE_MAX = 0, 120

# Binary encodings used by the feature builder.
BINARY_ENCODINGS = {
    "transaction_type": {"B2C": 0, "B2B": 1},
    "customer_type": {"EXPAT": 0, "LOCAL": 1},
}


@dataclass(frozen=True)
class CostModel:
    """Money parameters of the threshold and projection operators."""

    fp_cost: int = FP_COST
    multiplier: Decimal = FRAUD_COST_MULTIPLIER
    high_value: Decimal = HIGH_VALUE_LIMIT
    manual_cost: int = MANUAL_REVIEW_COST
    annual_volume: int = ANNUAL_VOLUME
