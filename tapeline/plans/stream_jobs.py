"""Streaming jobs: land a range of the input, run, stop, land the next one, restart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeline.operators.previews import extract_page_previews
from tapeline.plans.user_jobs import DEFAULT_FOLLOWS
from tapeline.session import scratch_folder
from tapeline.sources.tables import read_table
from tapeline.streaming import ingest_stream, traffic_stream, user_stream


def ranges(df: DataFrame, col: str, parts: int) -> list[tuple[int, int]]:
    """``parts`` consecutive ``[lo, hi)`` ranges covering the column's values."""
    row = df.agg(F.min(col).alias("lo"), F.max(col).alias("hi")).first()
    if row.lo is None:
        return []
    lo, hi = int(row.lo), int(row.hi) + 1
    step = max(1, -(-(hi - lo) // parts))
    return [(a, min(a + step, hi)) for a in range(lo, hi, step)]


def stream_ingest_polls(spark: SparkSession, root: str) -> DataFrame:
    """Ingest the polls as a stream, stopped and restarted after each range; the final posts."""
    work = scratch_folder(spark, "stream-ingest")
    raw = read_table(spark, root, "raw_status")
    base = {n: read_table(spark, root, n) for n in ("author", "post", "post_media")}
    previews = extract_page_previews(read_table(spark, root, "fetched_page")).checkpoint()
    for k, part in enumerate(ranges(raw, "batch_id", 4)):
        ingest_stream.land_polls(raw, f"{work}/landing", [part], k)
        ingest_stream.run_ingest_stream(spark, f"{work}/landing", f"{work}/state",
                                        f"{work}/checkpoint", base, previews)
    return ingest_stream.final_tables(spark, f"{work}/state", base)["post"]


def stream_user_changes(spark: SparkSession, root: str) -> DataFrame:
    """Apply the request log as a stream, restarted after each range; the final favorites."""
    work = scratch_folder(spark, "stream-users")
    req = read_table(spark, root, "api_request")
    base = {n: read_table(spark, root, n) for n in ("user_profile", "user_favorite")}
    author = read_table(spark, root, "author")
    for k, part in enumerate(ranges(req, "seq", 4)):
        user_stream.land_requests(req, f"{work}/landing", [part], k)
        user_stream.run_user_stream(spark, f"{work}/landing", f"{work}/state", f"{work}/checkpoint",
                                    base, author, DEFAULT_FOLLOWS)
    return user_stream.final_tables(spark, f"{work}/state", base)["user_favorite"]


def stream_route_traffic(spark: SparkSession, root: str) -> DataFrame:
    """Count requests per route and window as they arrive, restarted after each range; the final counts."""
    work = scratch_folder(spark, "stream-traffic")
    req = read_table(spark, root, "api_request")
    for k, part in enumerate(ranges(req, "seq", 4)):
        user_stream.land_requests(req, f"{work}/landing", [part], k)
        traffic_stream.run_traffic_stream(spark, f"{work}/landing", f"{work}/state", f"{work}/checkpoint")
    return traffic_stream.traffic_so_far(spark, f"{work}/state")
