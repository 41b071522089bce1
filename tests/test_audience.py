"""Notifications, suggestions, influence and API records."""

import numpy as np
import pytest

from tapeline.plans import audience_jobs as jobs
from tapeline.plans import feed_jobs, report_jobs
from tapeline.sources.tables import read_table

from tests.conftest import assert_same, data_root


@pytest.mark.parametrize("name", ["notify_missed_posts", "recommend_authors", "api_records_json"])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_against_sql(spark, scale, name):
    root = data_root(scale)
    assert_same(getattr(jobs, name)(spark, root), root, getattr(jobs, name.upper() + "_SQL"))


def test_page_of_one_user(spark, mid_root):
    assert_same(feed_jobs.feed_page_for_user(spark, mid_root), mid_root, feed_jobs.FEED_PAGE_FOR_USER_SQL)


def test_messages_get_new_ids(spark, small_root, tmp_path):
    missed = jobs.notify_missed_posts(spark, small_root, out=str(tmp_path / "out"))
    stored = read_table(spark, small_root, "user_notification")
    after = spark.read.parquet(str(tmp_path / "out" / "user_notification"))
    assert after.count() == stored.count() + missed.count() == after.select("user_notification_id").distinct().count()


def test_influence_solves_its_equation(spark, mid_root):
    got = {r.author_id: r.influence for r in jobs.author_influence(spark, mid_root).collect()}
    ids = sorted(r.author_id for r in read_table(spark, mid_root, "author").collect())
    at = {a: i for i, a in enumerate(ids)}
    quotes = np.zeros((len(ids), len(ids)))
    for r in read_table(spark, mid_root, "post").select("author_id", "quote_author_id").collect():
        if r.author_id in at and r.quote_author_id in at and r.author_id != r.quote_author_id:
            quotes[at[r.quote_author_id], at[r.author_id]] += 1
    sums = quotes.sum(axis=0)
    moves = np.where(sums > 0, quotes / np.maximum(sums, 1), 1 / len(ids))
    exact = np.linalg.solve(np.eye(len(ids)) - 0.85 * moves, np.full(len(ids), 0.15 / len(ids)))
    assert np.allclose([got[a] for a in ids], exact, rtol=1e-3, atol=0)


def test_tagging_twice_adds_nothing(spark, mid_root):
    from tapeline.operators.tags import tag_posts
    assert_same(report_jobs.tag_posts(spark, mid_root), mid_root, report_jobs.TAG_POSTS_SQL)
    post, tag = (read_table(spark, mid_root, n) for n in ("post", "tag"))
    once = report_jobs.tag_posts(spark, mid_root)
    assert tag_posts(post, tag, once).count() == once.count()


def test_tag_words(spark):
    from tapeline.operators.tags import mentioned_tags
    # Texts made up for the test.
    post = spark.createDataFrame([(1, "$abc, up"), (2, "($ABC) $ABC"), (3, "$ABCD US$ABC"), (4, None), (5, "$AİRX")],
                                 "status_id bigint, text string")
    tag = spark.createDataFrame([(7, "$ABC"), (8, "$abc"), (9, "$AI")], "tag_id int, tag string")
    assert sorted(map(tuple, mentioned_tags(post, tag).collect())) == [("1", 7), ("1", 8), ("2", 7), ("2", 8)]
