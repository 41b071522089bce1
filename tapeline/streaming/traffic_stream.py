"""Requests per route in overlapping windows of time, counted as they arrive.

Each micro-batch adds its counts to a table partitioned by batch; what a window holds is the sum of
them.  So late requests count whenever they come, no window has to be held open in memory, and a
batch that runs again replaces its own counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeline.operators import users as user_ops
from tapeline.sources.batches import BatchedTables
from tapeline.streaming.user_stream import landed_schema

WINDOW, STEP = "10 minutes", "5 minutes"
SCHEMAS = {"traffic": "window_start timestamp, path string, requests bigint, malformed bigint"}


def route_traffic(api_request: DataFrame) -> DataFrame:
    """``window_start, path, requests, malformed``: all requests, and the write requests that can't be read."""
    profiles, _ = user_ops.parse_user_requests(api_request)
    favorites, _ = user_ops.parse_favorite_requests(api_request)
    invalid = [df.filter("NOT valid").select("ts", F.lit(path).alias("path"), F.lit(0).alias("requests"), F.lit(1).alias("malformed"))
               for df, path in ((profiles, user_ops.USER_ROUTE), (favorites, user_ops.FAVORITE_ROUTE))]
    seen = api_request.select("ts", "path", F.lit(1).alias("requests"), F.lit(0).alias("malformed"))
    return (seen.unionByName(invalid[0]).unionByName(invalid[1])
            .groupBy(F.window("ts", WINDOW, STEP).start.alias("window_start"), "path")
            .agg(F.sum("requests").alias("requests"), F.sum("malformed").alias("malformed")))


def run_traffic_stream(spark: SparkSession, landing: str, state_root: str, checkpoint: str) -> None:
    """Count every landed request file not yet counted, then stop."""
    state = BatchedTables(spark, state_root, SCHEMAS)
    query = (spark.readStream.schema(landed_schema()).parquet(landing).writeStream
             .foreachBatch(lambda batch, batch_id: state.save(batch_id, traffic=route_traffic(batch)))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def traffic_so_far(spark: SparkSession, state_root: str) -> DataFrame:
    """The windows as all batches so far make them."""
    return (BatchedTables(spark, state_root, SCHEMAS).rows("traffic").groupBy("window_start", "path")
            .agg(F.sum("requests").alias("requests"), F.sum("malformed").alias("malformed")))
