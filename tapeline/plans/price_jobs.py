"""Price-chart jobs over the raw bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tapeline.operators import prices as price_ops
from tapeline.sources.outputs import save_outputs
from tapeline.sources.tables import read_table


def bars(spark: SparkSession, root: str) -> DataFrame:
    good, _ = price_ops.scan_price_bars(read_table(spark, root, "price_bar"))
    return good


def indexed_bars(spark: SparkSession, root: str) -> DataFrame:
    return price_ops.bar_index(bars(spark, root))


def scan_price_bars(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Parsed bars, one per symbol and time; writes ``rejects`` with reasons."""
    good, rejects = price_ops.scan_price_bars(read_table(spark, root, "price_bar"))
    save_outputs(spark, "price-bars", out, rejects=rejects)
    return good.select("symbol", "begins_at", "close_raw", "close")


_BARS = """
(SELECT symbol, strptime(begins_at, '%Y-%m-%dT%H:%M:%SZ') AS begins_at, min(close_price) AS close_raw,
        printf('%.2f', CAST(min(close_price) AS DOUBLE))::DOUBLE AS close
 FROM price_bar
 WHERE regexp_full_match(begins_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z')
   AND TRY_STRPTIME(begins_at, '%Y-%m-%dT%H:%M:%SZ') IS NOT NULL
   AND regexp_full_match(close_price, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')
 GROUP BY symbol, begins_at)
"""

SCAN_PRICE_BARS_SQL = f"SELECT symbol, begins_at, close_raw, close FROM {_BARS}"

_INDEXED = f"""
(SELECT *, CAST(row_number() OVER (PARTITION BY symbol ORDER BY begins_at) - 1 AS INTEGER) AS i
 FROM {_BARS})
"""


def price_bar_index(spark: SparkSession, root: str) -> DataFrame:
    """Each bar's 0-based position in its symbol's series."""
    return indexed_bars(spark, root).select("symbol", "begins_at", "i")


PRICE_BAR_INDEX_SQL = f"SELECT symbol, begins_at, i FROM {_INDEXED}"


def price_day_labels(spark: SparkSession, root: str) -> DataFrame:
    """Axis labels: month/day where the date changes."""
    return price_ops.day_labels(indexed_bars(spark, root)).select("symbol", "i", "axis_label")


PRICE_DAY_LABELS_SQL = f"""
SELECT symbol, i, CASE WHEN i = 0 OR d <> lag(d) OVER (PARTITION BY symbol ORDER BY i) THEN d
                  ELSE '' END AS axis_label
FROM (SELECT *, strftime(begins_at, '%-m/%-d') AS d FROM {_INDEXED})
"""


def summary(spark: SparkSession, root: str) -> DataFrame:
    return price_ops.series_summary(indexed_bars(spark, root))


def price_first_last(spark: SparkSession, root: str) -> DataFrame:
    """First and last rounded close and bar count per symbol."""
    return summary(spark, root).select("symbol", "first", "last", "n")


PRICE_FIRST_LAST_SQL = f"""
SELECT symbol, arg_min(close, i) AS first, arg_max(close, i) AS last, CAST(count(*) AS INTEGER) AS n
FROM {_INDEXED} GROUP BY symbol
"""


def price_extremes(spark: SparkSession, root: str) -> DataFrame:
    """Lowest and highest rounded close per symbol, earliest bar on ties."""
    return summary(spark, root).select("symbol", "low", "low_i", "high", "high_i")


PRICE_EXTREMES_SQL = f"""
SELECT symbol, min(close) AS low, CAST(arg_min(i, (close, i)) AS INTEGER) AS low_i,
       max(close) AS high, CAST(arg_min(i, (-close, i)) AS INTEGER) AS high_i
FROM {_INDEXED} GROUP BY symbol
"""


def price_change_and_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Percent change from first close to the high, and integer axis bounds."""
    return summary(spark, root).select("symbol", "pct_chg", "lower_bound", "upper_bound")


PRICE_CHANGE_AND_BOUNDS_SQL = f"""
SELECT symbol,
       CASE WHEN first <> 0 THEN printf('%.2f', printf('%.2f', high / first * 100)::DOUBLE - 100)::DOUBLE
       END AS pct_chg,
       CAST(floor(low) AS BIGINT) AS lower_bound, CAST(ceil(high) AS BIGINT) AS upper_bound
FROM ({PRICE_FIRST_LAST_SQL}) JOIN (SELECT symbol, min(close) AS low, max(close) AS high
                                     FROM {_INDEXED} GROUP BY symbol) USING (symbol)
"""


def labelled_bars(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    indexed = indexed_bars(spark, root)
    s = price_ops.series_summary(indexed)
    return price_ops.point_labels(price_ops.day_labels(indexed), s), s


def price_point_labels(spark: SparkSession, root: str) -> DataFrame:
    """Chart point labels: low, high with change, first and last."""
    labelled, _ = labelled_bars(spark, root)
    return labelled.select("symbol", "i", "point_label")


def price_half_steps(spark: SparkSession, root: str) -> DataFrame:
    """Closes snapped to the nearest half unit, ties to even."""
    return price_ops.half_steps(indexed_bars(spark, root)).select("symbol", "i", "half_step")


PRICE_HALF_STEPS_SQL = f"SELECT symbol, i, round_even(close * 2, 0) / 2 AS half_step FROM {_INDEXED}"


def price_chart_series(spark: SparkSession, root: str) -> DataFrame:
    """Per symbol: everything a line chart of the week needs."""
    labelled, s = labelled_bars(spark, root)
    return price_ops.chart_series(labelled, s)


def price_daily_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per symbol and day: bars, first, last, low and high close."""
    return price_ops.daily_summary(bars(spark, root))


PRICE_DAILY_SUMMARY_SQL = f"""
SELECT symbol, CAST(begins_at AS DATE) AS day, CAST(count(*) AS INTEGER) AS bars,
       arg_min(close, begins_at) AS first_close, arg_max(close, begins_at) AS last_close,
       min(close) AS low_close, max(close) AS high_close
FROM {_BARS} GROUP BY symbol, CAST(begins_at AS DATE)
"""


def price_series_filled(spark: SparkSession, root: str) -> DataFrame:
    """Every symbol's close at every market time, so that series line up and compare."""
    return price_ops.filled_series(bars(spark, root))


PRICE_SERIES_FILLED_SQL = f"""
WITH b AS {_BARS},
t AS (SELECT s.symbol, m.begins_at FROM (SELECT symbol, min(begins_at) AS first FROM b GROUP BY symbol) s
      JOIN (SELECT DISTINCT begins_at FROM b) m ON m.begins_at >= s.first)
SELECT t.symbol, t.begins_at, b.close, b.begins_at <> t.begins_at AS filled
FROM t ASOF JOIN b ON b.symbol = t.symbol AND t.begins_at >= b.begins_at
"""
