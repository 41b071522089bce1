"""What jobs write beside their answer can be read back, reasons included."""

from pyspark.sql import functions as F

from tapeline.plans import price_jobs, store_jobs, user_jobs
from tapeline.session import scratch_folder


def test_rejects_and_next_tables_are_written(spark, small_root):
    def run(job):
        out = scratch_folder(spark, "test-outputs")
        return job(spark, small_root, out), lambda name: spark.read.parquet(f"{out}/{name}")

    bars, read = run(price_jobs.scan_price_bars)
    assert {r.reason for r in read("rejects").collect()} <= {"bad_time", "bad_close"} and bars.count() > 0

    changes, read = run(user_jobs.parse_user_requests)
    assert read("rejects").count() == changes.filter("not valid").count() > 0
    assert read("rejects").filter("reason is null").count() == 0

    lists, read = run(user_jobs.parse_favorite_requests)
    assert read("rejects").select("seq").distinct().count() == lists.filter("not valid").select("seq").distinct().count()

    favorites, read = run(user_jobs.apply_user_changes)
    assert read("user_favorite").exceptAll(favorites).count() == 0
    assert {r.action for r in read("actions").select("action").distinct().collect()} == {"login", "register"}
    registered = read("actions").filter(F.col("action") == "register").count()
    stored = spark.read.parquet(f"{small_root}/user_profile.parquet").count()
    assert read("user_profile").count() == stored + registered
    assert read("rejects").filter("reason is null").count() == 0

    authors, read = run(store_jobs.upsert_authors)
    assert read("author").count() == authors.count() and "reason" in read("rejects").columns
