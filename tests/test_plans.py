"""Physical plans: top-k and pushed filters where expected, Python only where needed."""

import contextlib
import io

from pyspark.sql import functions as F

from tapeline.operators import feed as feed_ops
from tapeline.plans import feed_jobs, post_jobs, report_jobs
from tapeline.sources.tables import read_table


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_single_page_is_top_k_with_pushdown(spark, mid_root):
    post, author = read_table(spark, mid_root, "post"), read_table(spark, mid_root, "author")
    keys = (feed_ops.known_author_posts(post.select("status_id", "author_id", "created_at"), author)
            .filter(F.col("created_at") < F.lit("2026-12-01").cast("timestamp"))
            .orderBy(*feed_ops.page_order()).limit(100))
    p = plan(keys)
    assert "TakeOrderedAndProject" in p
    assert "LessThan(created_at" in p
    assert "ReadSchema: struct<status_id:bigint,author_id:bigint,created_at:timestamp>" in p


def test_per_author_cut_runs_before_the_shuffle(spark, mid_root):
    p = plan(feed_jobs.feed_pages_all_users(spark, mid_root))
    assert "WindowGroupLimit" in p and "Partial" in p


def test_python_only_in_cleaning(spark, mid_root):
    assert "ArrowEvalPython" not in plan(feed_jobs.status_author_view(spark, mid_root))
    assert "ArrowEvalPython" not in plan(report_jobs.tag_summary(spark, mid_root))
    cleaning = plan(post_jobs.unescape_post_text(spark, mid_root))
    assert "ArrowEvalPython" in cleaning
    assert "MapInPandas" in plan(post_jobs.extract_page_previews(spark, mid_root))


def test_tag_join_on_integer_ids(spark, mid_root):
    p = plan(report_jobs.join_status_tags(spark, mid_root))
    assert "ReadSchema: struct<status_id:bigint,created_at:timestamp>" in p
