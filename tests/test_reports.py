"""Tag and report jobs against SQL."""

import pytest

from tapeline.plans import report_jobs as jobs

from tests.conftest import assert_same, duck


@pytest.mark.parametrize("name", ["join_status_tags", "tag_daily_counts",
                                  "author_daily_post_counts", "request_route_summary",
                                  "author_fanout"])
def test_against_sql(spark, mid_root, name):
    assert_same(getattr(jobs, name)(spark, mid_root), mid_root,
                getattr(jobs, name.upper() + "_SQL"))


def test_tag_summary_order(spark, mid_root):
    got = [tuple(r) for r in jobs.tag_summary(spark, mid_root).collect()]
    _, want = duck(mid_root, jobs.TAG_SUMMARY_SQL)
    assert got == [tuple(r) for r in want]


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_daily_active_users_within_five_percent(spark, scale):
    from tests.conftest import data_root
    root = data_root(scale)
    got = {r.day: r.active_users for r in jobs.approx_daily_active_users(spark, root).collect()}
    _, exact = duck(root, jobs.EXACT_DAILY_ACTIVE_USERS_SQL)
    assert set(got) == {d for d, _ in exact}
    for day, n in exact:
        assert abs(got[day] - n) <= 0.05 * n, (day, got[day], n)
