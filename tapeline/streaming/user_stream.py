"""The user-state job on the request log read as a stream.

Each micro-batch validates its requests, applies registrations and logins
against the profiles written so far, seeds default follows for new users,
applies favorite lists, and adds the changed profile and favorite rows, and the
requests it rejects with the reason.
Each user's requests must arrive in ``seq`` order; rows are never dropped
for lateness.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from tapeline import schemas
from tapeline.functions.keys import guid_key
from tapeline.operators import users as user_ops
from tapeline.sources.batches import BatchedTables

STATE_SCHEMAS = {
    "user_profile": "guid string, push_setting int, device_token string, created_time timestamp, "
                    "login_time timestamp, k string",
    "user_favorite": "user_guid string, author_id bigint, active int, k string",
    "rejects": "seq bigint, reason string",
}
STATE_KEYS = {"user_profile": ["k"], "user_favorite": ["k", "author_id"]}


def landed_schema() -> StructType:
    return StructType(schemas.API_REQUEST.fields + [StructField("chunk", IntegerType(), True)])


def land_requests(requests: DataFrame, landing: str, chunks: list[tuple[int, int]],
                  first: int = 0) -> None:
    """Write requests into one folder per chunk of ``seq`` values, oldest chunk first."""
    for k, (lo, hi) in enumerate(chunks, start=first):
        (requests.filter((F.col("seq") >= lo) & (F.col("seq") < hi))
         .write.mode("errorifexists").parquet(f"{landing}/chunk={k:05d}"))


def keyed_profiles(df: DataFrame) -> DataFrame:
    return df.withColumn("k", guid_key("guid"))


def keyed_favorites(df: DataFrame) -> DataFrame:
    return df.withColumn("k", guid_key("user_guid"))


def keyed(base: dict[str, DataFrame]) -> dict[str, DataFrame]:
    return {"user_profile": keyed_profiles(base["user_profile"]), "user_favorite": keyed_favorites(base["user_favorite"])}


def user_batch(state: BatchedTables, base: dict[str, DataFrame], author: DataFrame,
               default_ids: list[int]):
    """The ``foreachBatch`` function: one micro-batch of requests into the state."""
    def run(batch: DataFrame, batch_id: int) -> None:
        changes = apply_requests(state, base, author, default_ids, batch.drop("chunk"), batch_id)
        state.save(batch_id, **{name: changes[name] for name in STATE_SCHEMAS})
    return run


def apply_requests(state: BatchedTables, base: dict[str, DataFrame], author: DataFrame, default_ids: list[int],
                   requests: DataFrame, batch_id: int) -> dict[str, DataFrame]:
    """What a batch of requests adds to the tables that earlier batches left.

    ``user_profile`` and ``user_favorite`` have the changed rows, ``rejects`` the requests that changed
    nothing, with the reason, ``actions`` the registrations and logins, and ``follows`` the
    follows that started or ended (see ``follow_changes``).
    """
    req = requests.checkpoint()
    changes, invalid = user_ops.parse_user_requests(req)
    items, invalid_lists = user_ops.parse_favorite_requests(req)
    changes, items = changes.checkpoint(), items.checkpoint()
    # Stored rows are read only for the users and follows this batch touches, and once: several steps use them.
    users = (changes.select(F.col("guid").alias("k"))
             .unionByName(items.select(F.col("guid").alias("k"))).filter(F.col("k").isNotNull()))
    profiles = state.table("user_profile", base["user_profile"], before=batch_id, only=users).drop("k").checkpoint()
    next_profiles, actions, refused = user_ops.upsert_user_profiles(profiles, changes)
    actions = actions.checkpoint()
    regs = user_ops.registrations(actions)
    changed_users = changes.filter(F.col("valid")).select(F.col("guid").alias("k")).distinct()
    profile_part = keyed_profiles(next_profiles).join(changed_users, "k", "left_semi").checkpoint()
    seeds, _ = user_ops.seed_default_favorites(regs, author, default_ids)
    applied, not_applied = user_ops.applicable_favorites(items, profiles, regs, author)
    fav_changes = (applied.select("guid", "author_id", "active", "seq", "item")
                   .unionByName(seeds.select("guid", "author_id", "active", "seq",
                                             F.lit(-1).alias("item")))).checkpoint()
    touched = fav_changes.select(F.col("guid").alias("k"), "author_id")
    current = state.table("user_favorite", base["user_favorite"], before=batch_id, only=touched).drop("k").checkpoint()
    return {"user_profile": profile_part,
            "user_favorite": keyed_favorites(user_ops.merge_favorites(current, fav_changes)),
            "rejects": reduce(DataFrame.unionByName, [invalid, refused, invalid_lists, not_applied]).checkpoint(),
            "actions": actions, "follows": user_ops.follow_changes(current, fav_changes)}


def run_user_stream(spark: SparkSession, landing: str, state_root: str, checkpoint: str,
                    base: dict[str, DataFrame], author: DataFrame, default_ids: list[int],
                    files_per_batch: int | None = None) -> None:
    """Process every landed request file not yet processed, then stop.

    All that has landed since the last run is one micro-batch, however many files it
    is; ``files_per_batch`` splits it, which keeps the order only if each file holds a
    later range than the one before.
    """
    state = BatchedTables(spark, state_root, STATE_SCHEMAS, STATE_KEYS)
    source = spark.readStream.schema(landed_schema())
    if files_per_batch:
        source = source.option("maxFilesPerTrigger", files_per_batch)
    stream = source.parquet(landing)
    query = (stream.writeStream.foreachBatch(user_batch(state, keyed(base), author, default_ids))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def final_tables(spark: SparkSession, state_root: str, base: dict[str, DataFrame]) -> dict[str, DataFrame]:
    state = BatchedTables(spark, state_root, STATE_SCHEMAS, STATE_KEYS)
    return {name: state.table(name, rows).drop("k") for name, rows in keyed(base).items()}
