"""Recovery of rejected batches."""

from __future__ import annotations

import json
from collections import Counter

import pytest

from tests.oracle import assert_same_multiset
from tests.test_edge_cases import customers, geo, raw_df, raw_row
from txrisk.plans import recovery
from txrisk.plans.loading_jobs import load_new_batches
from txrisk.session import new_run_dir
from txrisk.sources.warehouse import Warehouse


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same_multiset(recovery.recover_rejected_batches(spark, folder), folder, recovery.RECOVER_REJECTED_BATCHES_SQL)


def test_sound_rows_are_loaded_once(spark):
    """Made-up batches: 2 and 3 are rejected, for a bad class, two ages at once, and a bad age."""
    raw = raw_df(spark, [
        raw_row(1, 1), raw_row(2, 1, customer=2),
        raw_row(1, 2), raw_row(3, 2, cls=7, amount="-1.00"), raw_row(4, 2, customer=3, area="New Quay"), raw_row(5, 2, amount=None, customer=4),
        raw_row(6, 2, customer=2, age=41), raw_row(7, 2, customer=2, age=42), raw_row(8, 2, customer=9, ctype="EXPAT", age=51),
        raw_row(4, 3, customer=3, age=60), raw_row(9, 3, customer=3, age=60), raw_row(10, 3, customer=5, age=121)])
    wh = Warehouse(spark, new_run_dir(spark, "recovery-test"))
    load_new_batches(wh, raw, geo(spark), customers(spark))
    before = Counter(map(tuple, wh.read("fact_transactions").collect()))
    for _ in range(2):
        report = {r[0]: tuple(r)[1:] for r in recovery.recover_batches(wh, raw).collect()}
        assert report == {2: (7, 3, 1, 2), 3: (3, 1, 0, 1)}
        fact = Counter(map(tuple, wh.read("fact_transactions").collect()))
        assert not before - fact and sorted(r[0] for r in fact.elements()) == [1, 2, 4, 8, 9]
        dimension = {r[0]: (r[1], r[2]) for r in wh.read("dim_customer").collect()}
        assert dimension == {1: ("LOCAL", 30), 2: ("LOCAL", 30), 3: ("LOCAL", 30), 4: ("LOCAL", 30), 9: ("LOCAL", 50)}
        assert {r.geo_area_name for r in wh.read("dim_geo_area").collect()} == {"Cedar Flats", "Opal Heights", "New Quay"}
        refused = {json.loads(r.row)["transaction_id"]: set(r.reason.split(",")) for r in wh.read("quarantine").collect()}
        assert refused == {3: {"class_value", "amount_negative"}, 6: {"customer_conflict"}, 7: {"customer_conflict"}, 10: {"age_value"}}
