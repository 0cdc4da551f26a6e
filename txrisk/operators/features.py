"""Feature preparation: split, encode, one-hot areas, align and scale.

Everything is fitted on the training split only and applied identically to every row.  The
fitted state (area list, means, deviations) is small and travels in a :class:`FeatureSpec`.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txrisk.config import BINARY_ENCODINGS, SEED
from txrisk.operators.ids import rank_within_groups
from txrisk.schemas import TXN_KEY, V_COLUMNS

# Model inputs before the area indicators, in order.
BASE_FEATURES = V_COLUMNS + ["amount", "transaction_type", "time_days", "customer_type", "age",
                             "is_3ds", "is_tokenized"]
AREA_PREFIX = "geo_area_"


def stratified_split(df: DataFrame, label: str = "is_fraud", test: float = 0.2, val: float = 0.25,
                     seed: int = SEED) -> DataFrame:
    """Add ``split`` (train / val / test) preserving each class's share, reproducibly.

    Within each class rows are ordered by a seeded hash of the id (then the id); the first
    ``round(test * n)`` are test and the next ``round(val * rest)`` are validation.  Ranks come
    from range-partitioned numbering, so no class is gathered into one task.
    """
    keyed = df.withColumn("_h", F.md5(F.concat(F.lit(f"{seed}:"), F.col("transaction_id").cast("string"))))
    ranked = rank_within_groups(keyed, label, ["_h", "transaction_id"], "_r")
    n = F.col("_group_n")
    n_test = F.round(n * F.lit(test))
    n_val = F.round((n - n_test) * F.lit(val))
    split = (F.when(F.col("_r") < n_test, F.lit("test"))
             .when(F.col("_r") < n_test + n_val, F.lit("val"))
             .otherwise(F.lit("train")))
    return ranked.withColumn("split", split).drop("_h", "_r", "_group_n")


def encode_binary(col: str) -> Column:
    """Map a two-valued category to 0 / 1 (as double); any other value becomes null."""
    mapping = BINARY_ENCODINGS[col]
    expr = None
    for k, v in mapping.items():
        expr = (F.when(F.col(col) == F.lit(k), F.lit(float(v))) if expr is None
                else expr.when(F.col(col) == F.lit(k), F.lit(float(v))))
    return expr


def raw_feature_columns(areas: list[str]) -> list[Column]:
    """Unscaled feature columns: numeric values, binary encodings and area indicators."""
    cols = []
    for c in BASE_FEATURES:
        cols.append(encode_binary(c) if c in BINARY_ENCODINGS else F.col(c).cast("double"))
    for a in areas:
        # Exact comparison; a null or unseen area gives 0 on every indicator.
        cols.append(F.coalesce(F.col("geo_area") == F.lit(a), F.lit(False)).cast("double"))
    return [c.alias(f"_f{i}") for i, c in enumerate(cols)]


@dataclass
class FeatureSpec:
    """Fitted feature state: training areas, column order, means and deviations."""

    areas: list[str]
    names: list[str]
    means: list[float]
    stds: list[float]

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    @staticmethod
    def from_json(text: str) -> "FeatureSpec":
        return FeatureSpec(**json.loads(text))


def fit_features(train: DataFrame) -> FeatureSpec:
    """Fit the area list and the scaling statistics on training rows (one aggregate each)."""
    areas = sorted(r[0] for r in train.where(F.col("geo_area").isNotNull())
                   .select("geo_area").distinct().collect())   # one row per area name
    raw = train.select(*raw_feature_columns(areas))
    cols = raw.columns
    stats = raw.agg(*[F.avg(c).alias(f"m{i}") for i, c in enumerate(cols)],
                    *[F.stddev_pop(c).alias(f"s{i}") for i, c in enumerate(cols)]).first()
    means = [float(stats[f"m{i}"]) if stats[f"m{i}"] is not None else 0.0 for i in range(len(cols))]
    stds = []
    for i in range(len(cols)):
        s = stats[f"s{i}"]
        stds.append(1.0 if s is None or s == 0.0 else float(s))
    names = BASE_FEATURES + [AREA_PREFIX + a for a in areas]
    return FeatureSpec(areas=areas, names=names, means=means, stds=stds)


def apply_features(df: DataFrame, spec: FeatureSpec, keep: list[str] | None = None) -> DataFrame:
    """Scaled ``features`` (array of doubles, nulls kept) and ``feature_names`` for every row."""
    keep = keep if keep is not None else TXN_KEY
    raw = df.select(*keep, *raw_feature_columns(spec.areas))
    scaled = [((F.col(c) - F.lit(m)) / F.lit(s)) for c, m, s in
              zip(raw.columns[len(keep):], spec.means, spec.stds)]
    return raw.select(*keep, F.array(*scaled).alias("features"),
                      F.array(*[F.lit(n) for n in spec.names]).alias("feature_names"))


def _split_ctes() -> str:
    from txrisk.operators.loading import LOADED_FACT_CTES
    return LOADED_FACT_CTES + """,
ranked AS (
  SELECT transaction_id, transaction_date, is_fraud,
    row_number() OVER (PARTITION BY is_fraud
                       ORDER BY md5('42:' || CAST(transaction_id AS VARCHAR)), transaction_id) - 1 AS r,
    count(*) OVER (PARTITION BY is_fraud) AS n
  FROM fact
),
split AS (
  SELECT transaction_id, transaction_date, is_fraud,
    CASE WHEN r < round(n * 0.2) THEN 'test'
         WHEN r < round(n * 0.2) + round((n - round(n * 0.2)) * 0.25) THEN 'val'
         ELSE 'train' END AS split
  FROM ranked
)"""


# Reference SQL (DuckDB) for the seeded split and what follows from it.
STRATIFIED_SPLIT_SQL = f"WITH {_split_ctes()} SELECT transaction_id, transaction_date, split FROM split"

SPLIT_PROFILE_SQL = f"""WITH {_split_ctes()}
SELECT split, count(*) AS n_rows, count(*) FILTER (WHERE is_fraud) AS n_fraud,
  100.0::DOUBLE * count(*) FILTER (WHERE is_fraud) / count(*) AS fraud_rate_pct
FROM split GROUP BY split ORDER BY split"""

CLASS_WEIGHT_CANDIDATES_SQL = f"""WITH {_split_ctes()},
c AS (SELECT count(*) FILTER (WHERE NOT is_fraud) AS n_neg, count(*) FILTER (WHERE is_fraud) AS n_pos
      FROM split WHERE split = 'train'),
r AS (SELECT *, CASE WHEN n_pos > 0 THEN CAST(n_neg AS DOUBLE) / CAST(n_pos AS DOUBLE) END AS ratio FROM c)
SELECT CAST(i AS INTEGER) AS candidate_idx, n_neg, n_pos, ratio,
  CASE WHEN i = 5 THEN 10.0::DOUBLE ELSE ratio / CAST(power(2, i) AS DOUBLE) END AS pos_weight
FROM r, range(0, 6) t(i) ORDER BY candidate_idx"""
