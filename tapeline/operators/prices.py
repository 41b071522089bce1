"""Price-series summaries and chart labels.

Bars are unique per (symbol, begins_at) and cover a bounded span of
ten-minute bars, so per-symbol windows and aggregates stay small however
many symbols there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapeline.functions.numbers import float_text, half_step, round2

BAR_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z\z"
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def scan_price_bars(bars: DataFrame, symbols: list[str] | None = None,
                    start: str | None = None, end: str | None = None) -> tuple[DataFrame, DataFrame]:
    """``(bars, rejects)``: parsed bars, one per symbol and time, and bad rows.

    ``begins_at`` must be ``yyyy-MM-ddTHH:mm:ssZ`` (UTC) and the close a
    decimal number.  Repeated bars keep the smallest close text.  ``close``
    is rounded to cents; ``close_raw`` keeps the text.
    """
    ts = F.try_to_timestamp(F.col("begins_at"), F.lit("yyyy-MM-dd'T'HH:mm:ss'Z'"))
    parsed = bars.select(
        "symbol", "begins_at", "close_price",
        F.when(F.col("begins_at").rlike(BAR_TIME_PATTERN), ts).alias("ts"),
        F.when(F.col("close_price").rlike(DECIMAL_PATTERN),
               F.col("close_price").try_cast("double")).alias("value"))
    if symbols is not None:
        parsed = parsed.filter(F.col("symbol").isin(*symbols))
    reason = (F.when(F.col("ts").isNull(), F.lit("bad_time"))
              .when(F.col("value").isNull(), F.lit("bad_close")))
    checked = parsed.withColumn("reason", reason)
    valid = checked.filter(F.col("reason").isNull())
    if start is not None:
        valid = valid.filter(F.col("ts") >= F.to_timestamp(F.lit(start)))
    if end is not None:
        valid = valid.filter(F.col("ts") < F.to_timestamp(F.lit(end)))
    good = (valid
            .groupBy("symbol", F.col("ts").alias("begins_at"))
            .agg(F.min("close_price").alias("close_raw")))
    good = good.withColumn("close", round2(F.col("close_raw").cast("double")))
    rejects = checked.filter(F.col("reason").isNotNull()).select("symbol", "begins_at", "close_price",
                                                                "reason")
    return good, rejects


def _series() -> Window:
    return Window.partitionBy("symbol").orderBy("begins_at")


def bar_index(bars: DataFrame) -> DataFrame:
    """Add ``i``, the 0-based position of each bar in its symbol's series."""
    return bars.withColumn("i", (F.row_number().over(_series()) - 1).cast("int"))


def day_labels(indexed: DataFrame) -> DataFrame:
    """Add ``axis_label``: 'M/d' on the first bar and wherever the date changes."""
    d = F.date_format("begins_at", "M/d")
    return indexed.withColumn("_d", d).withColumn(
        "axis_label",
        F.when((F.col("i") == 0) | (F.col("_d") != F.lag("_d").over(_series())), F.col("_d"))
        .otherwise(F.lit(""))).drop("_d")


def series_summary(indexed: DataFrame) -> DataFrame:
    """Per symbol: ``n, first, last, low, low_i, high, high_i, pct_chg,
    lower_bound, upper_bound``.

    Extremes compare rounded closes; ties go to the earliest bar.
    ``pct_chg = r(r(high / first * 100) - 100)``, NULL when first is 0.
    """
    s = indexed.groupBy("symbol").agg(
        F.count(F.lit(1)).cast("int").alias("n"),
        F.min_by("close", "i").alias("first"),
        F.max_by("close", "i").alias("last"),
        F.min(F.struct("close", "i")).alias("_low"),
        F.min(F.struct((-F.col("close")).alias("neg"), "i")).alias("_high"))
    first = F.col("first")
    high = -F.col("_high.neg")
    pct = F.when(first != 0, round2(round2(high / first * 100) - 100))
    return s.select(
        "symbol", "n", "first", "last",
        F.col("_low.close").alias("low"), F.col("_low.i").alias("low_i"),
        high.alias("high"), F.col("_high.i").alias("high_i"),
        pct.alias("pct_chg"),
        F.floor(F.col("_low.close")).alias("lower_bound"),
        F.ceil(high).alias("upper_bound"))


def point_labels(indexed: DataFrame, summary: DataFrame) -> DataFrame:
    """Add ``point_label``: low, high with percent change, first and last."""
    j = indexed.join(summary, "symbol")
    i, n = F.col("i"), F.col("n")
    high_label = F.when(F.col("pct_chg").isNull(),
                        F.concat(F.lit("high: "), float_text(F.col("high")))
                        ).otherwise(F.concat(F.lit("high: "), float_text(F.col("high")), F.lit(" ("),
                                             float_text(F.col("pct_chg")), F.lit("%)")))
    low_label = F.concat(F.lit("low: "), float_text(F.col("low")))
    far_from_start = (F.col("low_i") > 3) & (F.col("high_i") > 3)
    far_from_end = (F.col("low_i") < n - 3) & (F.col("high_i") < n - 3)
    label = (F.when(far_from_end & (i == n - 1), float_text(F.col("last")))
             .when(far_from_start & (i == 2), float_text(F.col("first")))
             .when(i == F.col("high_i"), high_label)
             .when(i == F.col("low_i"), low_label)
             .otherwise(F.lit("")))
    return j.select(*indexed.columns, label.alias("point_label"))


def filled_series(bars: DataFrame) -> DataFrame:
    """``symbol, begins_at, close, filled``: a close for every symbol at every market time from its first bar on.

    Market times are those of any symbol's bar.  Where a symbol has no bar its last close is carried
    forward and ``filled`` is true.
    """
    times = (bars.groupBy(F.to_date("begins_at").alias("day")).agg(F.sort_array(F.collect_set("begins_at")).alias("times")))
    end = bars.agg(F.to_date(F.max("begins_at")).alias("end")).first().end
    first = bars.groupBy("symbol").agg(F.min("begins_at").alias("first"))
    grid = (first.withColumn("day", F.explode(F.sequence(F.to_date("first"), F.lit(end)))).join(times, "day")
            .select("symbol", F.explode(F.filter("times", lambda t: t >= F.col("first"))).alias("begins_at")))
    carried = F.last("close", ignorenulls=True).over(_series())
    return (grid.join(bars.select("symbol", "begins_at", "close"), ["symbol", "begins_at"], "left")
            .select("symbol", "begins_at", carried.alias("close"), F.col("close").isNull().alias("filled")))


def half_steps(indexed: DataFrame) -> DataFrame:
    return indexed.withColumn("half_step", half_step(F.col("close")))


def chart_series(labelled: DataFrame, summary: DataFrame) -> DataFrame:
    """Per symbol: labels and closes joined in bar order, plus axis bounds.

    Each symbol's bars are bounded (unique ten-minute bars over the chart's
    span), so collecting them into one ordered array per symbol is bounded.
    """
    def joined(col: str, sep: str) -> Column:
        ordered = F.array_sort(F.collect_list(F.struct("i", F.col(col).alias("v"))))
        return F.array_join(F.transform(ordered, lambda x: x["v"]), sep)

    agg = labelled.groupBy("symbol").agg(
        joined("axis_label", "|").alias("axis_labels"),
        joined("close_raw", ",").alias("closes"),
        joined("point_label", "|").alias("point_labels"))
    return agg.join(summary.select("symbol", "n", "lower_bound", "upper_bound"), "symbol").select(
        "symbol", "n", "axis_labels", "closes", "point_labels", "lower_bound", "upper_bound")


def daily_summary(bars: DataFrame) -> DataFrame:
    """Per symbol and UTC day: bar count, first, last, low and high close."""
    return bars.groupBy("symbol", F.to_date("begins_at").alias("day")).agg(
        F.count(F.lit(1)).cast("int").alias("bars"),
        F.min_by("close", "begins_at").alias("first_close"),
        F.max_by("close", "begins_at").alias("last_close"),
        F.min("close").alias("low_close"),
        F.max("close").alias("high_close"))
