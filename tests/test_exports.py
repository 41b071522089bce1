"""Exports read back equal to their tables."""

import pytest

from tapeline.plans import export_jobs as jobs

from tests.conftest import assert_same


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["export_user_profile_csv", "export_user_notification_csv",
                                  "export_gzip_overwrite", "snapshot_by_weekday"])
def test_round_trip(spark, scale, name):
    from tests.conftest import data_root
    root = data_root(scale)
    assert_same(getattr(jobs, name)(spark, root), root, getattr(jobs, name.upper() + "_SQL"))
