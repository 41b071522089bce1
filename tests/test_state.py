"""Tables that batches add to: replays, folding, and batch ingest on top of them."""

from tapeline.plans.ingest_jobs import ingest_timeline_polls
from tapeline.session import scratch_folder
from tapeline.sources.batches import BatchedTables


def test_batches_keep_latest_rows_and_replay(spark, tmp_path):
    state = BatchedTables(spark, scratch_folder(spark, "test-state"), {"t": "id bigint, v bigint", "log": "v bigint"}, {"t": ["id"]})
    base = spark.createDataFrame([(0, -1), (50, -1)], "id bigint, v bigint")
    log = spark.createDataFrame([], "v bigint")
    assert state.next_batch("t") == 0 and state.table("log", log).count() == 0
    for n in (0, 1, 2, 3, 3, 4):  # batch 3 runs twice
        state.save(n, t=spark.createDataFrame([(n % 3, n)], "id bigint, v bigint"), log=spark.createDataFrame([(n,)], "v bigint"))
    assert state.next_batch("t") == 5
    latest = [(0, 3), (1, 4), (2, 2), (50, -1)]
    assert sorted(map(tuple, state.table("t", base).collect())) == latest
    assert sorted(map(tuple, state.table("t", base, before=3).collect())) == [(0, 0), (1, 1), (2, 2), (50, -1)]
    assert [tuple(r) for r in state.table("t", base, only=base.select("id").filter("id = 50")).collect()] == [(50, -1)]
    assert sorted(r.v for r in state.table("log", log).collect()) == list(range(5))
    folded = state.fold({"t": base, "log": log}, str(tmp_path / "folded"))
    afresh = BatchedTables(spark, scratch_folder(spark, "test-state"), state.schemas, state.keys)
    assert sorted(map(tuple, afresh.table("t", folded["t"]).collect())) == latest
