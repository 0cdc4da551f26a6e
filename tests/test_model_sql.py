"""Load report and seeded split queries against DuckDB reference SQL."""

from __future__ import annotations

import pytest

from tests.oracle import assert_same_multiset
from txrisk.operators import features, loading
from txrisk.plans import loading_jobs, modeling

CASES = [
    (loading_jobs.load_warehouse, loading.LOAD_WAREHOUSE_SQL),
    (modeling.stratified_split, features.STRATIFIED_SPLIT_SQL),
    (modeling.split_profile, features.SPLIT_PROFILE_SQL),
    (modeling.class_weight_candidates, features.CLASS_WEIGHT_CANDIDATES_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which, query, sql):
    folder = request.getfixturevalue(which)
    assert_same_multiset(query(spark, folder), folder, sql)


def test_split_is_stratified(spark, sf001):
    rows = modeling.stratified_split(spark, sf001).join(
        spark.read.parquet(f"{sf001}/card_txn_raw.parquet").select("transaction_id").distinct(),
        "transaction_id").count()
    assert rows > 0
    prof = {r.split: r for r in modeling.split_profile(spark, sf001).collect()}
    n = sum(r.n_rows for r in prof.values())
    assert abs(prof["test"].n_rows - 0.2 * n) <= 2 and abs(prof["val"].n_rows - 0.2 * n) <= 3
