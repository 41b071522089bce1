"""The whole batch ingest job."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeline.operators.ingest import ingest_polls
from tapeline.operators.previews import extract_page_previews
from tapeline.session import scratch_folder
from tapeline.sources.batches import BatchedTables
from tapeline.sources.tables import read_table, scan_timeline, table_path
from tapeline.streaming.ingest_stream import STATE_KEYS, STATE_SCHEMAS, STORED


def ingest_timeline_polls(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Load the landed polls into the stored tables; rows before, written and after.

    ``state`` is the folder of what earlier runs loaded (a new one by default), on top of
    the tables in ``root``.  A run adds only its changes there: authors that are new or
    differ, and new posts and media.  Another run over the same polls adds nothing.  What a run
    rejects goes to ``post_rejects`` and ``author_rejects`` there, with the reason.
    """
    stored = BatchedTables(spark, state or scratch_folder(spark, "ingest"), STATE_SCHEMAS, STATE_KEYS)
    run = max(stored.next_batch(name) for name in STATE_SCHEMAS)
    polls = scan_timeline(spark, table_path(root, "raw_status"))
    previews = extract_page_previews(read_table(spark, root, "fetched_page"))
    base = {name: read_table(spark, root, name) for name in STORED}
    before = {name: stored.table(name, base[name], before=run) for name in STORED}
    result = ingest_polls(polls, previews, before["author"], before["post"], before["post_media"])
    columns = before["author"].columns
    # Only authors that the polls name can differ.
    known = before["author"].join(result.author_changes.select("author_id"), "author_id", "left_semi")
    changed = result.author_changes.select(columns).exceptAll(known.select(columns))
    stored.save(run, author=changed, post=result.post_added, post_media=result.media_added,
                post_rejects=result.all_post_rejects(), author_rejects=result.author_rejects)

    def counted(df: DataFrame, name: str, stage: str) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("n")).select(
            F.lit(name).alias("table_name"), F.lit(stage).alias("stage"), "n")

    counts = reduce(DataFrame.unionByName, [
        counted(df, name, stage) for name in STORED
        for stage, df in (("before", before[name]), ("written", stored.rows(name).filter(F.col("batch") == run)),
                          ("after", stored.table(name, base[name], before=run + 1)))])
    return counts.groupBy("table_name").agg(*[
        F.sum(F.when(F.col("stage") == stage, F.col("n"))).alias(f"rows_{stage}")
        for stage in ("before", "written", "after")])
