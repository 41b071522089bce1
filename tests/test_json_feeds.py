"""Feeds in JSON: exact values, and damaged lines set aside."""

from contextlib import ExitStack

from tapeline.sources.json_feeds import read_json_feed


def test_damaged_lines_are_set_aside(spark, tmp_path):
    # Lines made up for the test; the second one is cut off.
    lines = ['{"symbol":"AB","close_price":" 1.50 ","volume":9007199254740993}', '{"symbol":"AB","clo', "{}"]
    (tmp_path / "bars.json").write_text("\n".join(lines))
    rows, damaged = read_json_feed(spark, str(tmp_path / "bars.json"), "price_bar")
    assert [(r.symbol, r.close_price, r.volume) for r in rows.collect()] == [
        ("AB", " 1.50 ", 9007199254740993), (None, None, None)]
    assert [r.record for r in damaged.collect()] == [lines[1]]


def test_a_kept_feed_is_read_once(spark, tmp_path):
    # Lines made up for the test: whole, blank, no object, text behind the object, another type, whole again.
    lines = ['{"symbol":"AB"}', " ", "null", '{"symbol":"AB"} x', '{"symbol":"AB","volume":"many"}', '{"symbol":"AB"}']
    feed = tmp_path / "bars.json"
    feed.write_text("\n".join(lines))
    cached = spark.sparkContext._jsc.getPersistentRDDs
    before = len(cached())
    with ExitStack() as kept:
        rows, damaged = read_json_feed(spark, str(feed), "price_bar", kept)
        assert [r.symbol for r in rows.collect()] == ["AB", "AB"]
        feed.unlink()
        assert [r.record for r in damaged.collect()] == lines[1:5]
    assert len(cached()) == before
