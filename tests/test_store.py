"""Stored-table jobs against SQL, and the two modes of column limits."""

import pytest

from tapeline.operators.integrity import apply_limits
from tapeline.plans import store_jobs as jobs

from tests.conftest import assert_same


@pytest.mark.parametrize("name", ["extract_authors", "dedupe_authors", "upsert_authors",
                                  "author_profile_versions", "check_foreign_keys",
                                  "referential_integrity_report", "scan_stored_tables",
                                  "author_lookup", "user_public_view", "check_column_constraints"])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_against_sql(spark, scale, name):
    from tests.conftest import data_root
    root = data_root(scale)
    assert_same(getattr(jobs, name)(spark, root), root, getattr(jobs, name.upper() + "_SQL"))


def test_limit_modes(spark):
    df = spark.createDataFrame([(1, "abcdef", "x"), (2, "ab", None), (3, "abc", "y")],
                               "id int, text string, name string")
    ok, bad = apply_limits(df, ["name"], {"text": 3}, "strict")
    assert sorted(r.id for r in ok.collect()) == [3]
    assert sorted((r.id, r.reason) for r in bad.collect()) == [(1, "text:too_long"), (2, "name:null")]
    ok, bad = apply_limits(df, ["name"], {"text": 3}, "ignore")
    assert sorted((r.id, r.text) for r in ok.collect()) == [(1, "abc"), (3, "abc")]
    assert [r.id for r in bad.collect()] == [2]


def test_conform(spark):
    from tapeline.sources.tables import conform
    raw = spark.createDataFrame([("2094591839418974208", "7", "x", "extra")],
                                "status_id string, author_id string, text string, junk string")
    got = conform(raw, "post")
    assert got.columns == ["status_id", "author_id", "created_at", "text", "quote_author_id",
                           "quote_text"]
    row = got.first()
    assert row.status_id == 2094591839418974208 and row.author_id == 7 and row.created_at is None


def test_scan_parameters(spark, mid_root):
    from pyspark.sql import functions as F

    from tapeline.operators.prices import scan_price_bars
    from tapeline.sources.tables import read_table, scan_timeline, table_path
    roster = spark.createDataFrame([("CNBC",), ("markets",)], "screen_name string")
    polls = scan_timeline(spark, table_path(mid_root, "raw_status"), roster=roster)
    assert {r.h for r in polls.select("user.screen_name").withColumnRenamed("screen_name", "h")
            .distinct().collect()} == {"CNBC", "markets"}
    with_reposts = scan_timeline(spark, table_path(mid_root, "raw_status"), include_reposts=True)
    assert with_reposts.count() == read_table(spark, mid_root, "raw_status").count()
    bars = read_table(spark, mid_root, "price_bar")
    symbol = (bars.groupBy("symbol").count()
              .orderBy(F.col("count").desc(), F.col("symbol")).first().symbol)
    good, _ = scan_price_bars(bars, symbols=[symbol], start="2026-12-08T00:00:00",
                              end="2026-12-09T00:00:00")
    rows = good.collect()
    assert rows and {r.symbol for r in rows} == {symbol}
    assert all(r.begins_at.day == 8 for r in rows)
