"""Price jobs against SQL, and chart labels of small series."""

import pytest

from tapeline.functions.numbers import round2
from tapeline.operators import prices as price_ops
from tapeline.plans import price_jobs as jobs

from tests.conftest import assert_same


@pytest.mark.parametrize("name", ["scan_price_bars", "price_bar_index", "price_day_labels",
                                  "price_first_last", "price_extremes",
                                  "price_change_and_bounds", "price_half_steps",
                                  "price_daily_summary"])
def test_against_sql(spark, mid_root, name):
    assert_same(getattr(jobs, name)(spark, mid_root), mid_root,
                getattr(jobs, name.upper() + "_SQL"))


def _series_df(spark, closes):
    rows = [("T", f"2026-12-07T{14 + i // 6:02d}:{(i % 6) * 10:02d}:00Z", c) for i, c in enumerate(closes)]
    raw = spark.createDataFrame(rows, "symbol string, begins_at string, close_price string")
    good, _ = price_ops.scan_price_bars(raw)
    indexed = price_ops.bar_index(good)
    s = price_ops.series_summary(indexed)
    labelled = price_ops.point_labels(price_ops.day_labels(indexed), s)
    return labelled, s


@pytest.mark.parametrize("closes,expected,bounds", [
    (["10", "11", "11", "11", "8", "12.5", "12.5", "9", "9", "9.5"],
     ["", "", "10.0", "", "low: 8.0", "high: 12.5 (25.0%)", "", "", "", "9.5"], (8, 13)),
    (["5", "5", "5"], ["high: 5.0 (0.0%)", "", ""], (5, 5)),
    # Low early: no room for the first close; high late: none for the last.
    (["4", "3.25", "5", "6", "7.129"], ["", "low: 3.25", "", "", "high: 7.13 (78.25%)"], (3, 8)),
    (["12345678.5", "12345679", "12345680.25"],
     ["low: 12345678.5", "", "high: 12345680.25 (0.0%)"], (12345678, 12345681)),
])
def test_chart_labels(spark, closes, expected, bounds):
    labelled, s = _series_df(spark, closes)
    assert [r.point_label for r in labelled.orderBy("i").collect()] == expected
    assert tuple(s.select("lower_bound", "upper_bound").first()) == bounds


def test_bad_bars_are_reported_with_any_range(spark):
    raw = spark.createDataFrame([("T", "2026-12-07T14:00:00Z", "1"), ("T", "2026-12-07T14:00:00Z\n", "1"),
                                 ("T", "2026-12-08T14:00:00Z", "2")], "symbol string, begins_at string, close_price string")
    good, bad = price_ops.scan_price_bars(raw, start="2026-12-08", end="2026-12-09")
    assert [r.close for r in good.collect()] == [2.0] and [r.reason for r in bad.collect()] == ["bad_time"]


def test_round2_matches_python(spark):
    values = [i / 1000 for i in range(0, 20000, 7)] + [2.675, 1.005, 0.125, 0.375]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(round2(df.x)).collect()]
    assert got == [round(v, 2) for v in values]
