"""CSV sources and sinks on small files written here (made-up rows for the tests)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from txrisk.schemas import STAGING_CSV_HEADER
from txrisk.sources.csv_io import (
    parse_flag,
    parse_number,
    read_export_csv,
    read_named_csv,
    read_staging_csv,
    write_csv,
)


def _write_text(path, lines):
    path.write_text("\n".join(lines) + "\n", encoding="utf-8")


def test_named_and_positional_reads(spark, tmp_path):
    values = ["12.5"] + ["0.25"] * 28 + ["100.000050", "0", "B2C", "0.000145", " Cedar Flats", "7",
                                         "LOCAL", "33", "1", "0"]
    _write_text(tmp_path / "batch.csv", [",".join(STAGING_CSV_HEADER), ",".join(values)])
    named = read_named_csv(spark, str(tmp_path)).first()
    assert named.time_seconds == 12.5 and named.customer_id == 7 and named.is_3ds == 1
    staged = read_staging_csv(spark, str(tmp_path)).first()
    assert staged.amount == Decimal("100.000050") and staged.geo_area == " Cedar Flats"


def test_export_round_trip_and_parsing(spark, tmp_path):
    df = spark.createDataFrame(
        [(1, dt.date(2025, 1, 3), True, Decimal("0.000050"), 1.5e-7),
         (2, dt.date(2025, 1, 4), False, Decimal("50000.000000"), float("nan"))],
        "transaction_id long, transaction_date date, flag_xgb boolean, amount decimal(18,6), "
        "expected_loss_aed double")
    write_csv(df, str(tmp_path / "out"))
    back = read_export_csv(spark, str(tmp_path / "out"))
    rows = {r.transaction_id: r for r in back.collect()}
    assert rows["1"].transaction_date == "2025-01-03" and rows["1"].flag_xgb == "true"
    assert rows["1"].amount == "0.000050" and rows["2"].amount == "50000.000000"
    parsed = back.select("transaction_id", parse_flag("flag_xgb").alias("f"),
                         parse_number("expected_loss_aed").alias("x")).collect()
    got = {r.transaction_id: (r.f, r.x) for r in parsed}
    assert got == {"1": (True, 1.5e-7), "2": (False, None)}


def test_flag_spellings(spark):
    df = spark.createDataFrame([(" T",), ("true",), ("1",), ("F",), ("false ",), ("0",), ("yes",)], "v string")
    got = [r.f for r in df.select(parse_flag("v").alias("f")).collect()]
    assert got == [True, True, True, False, False, False, None]
    nums = spark.createDataFrame([("abc",), ("NaN",), ("2.5",)], "v string")
    assert [r.x for r in nums.select(parse_number("v").alias("x")).collect()] == [None, None, 2.5]
