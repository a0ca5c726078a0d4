"""Running streams to the end of their input and writing micro-batches idempotently."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tidemart.plans.layers import Layers
from tidemart.sources.tables import SCHEMAS
from tidemart.sources.topics import ensure_folder, follow

log = logging.getLogger(__name__)

# Drain what is available, then stop: backfills, replays and tests.
DRAIN = {"availableNow": True}
# A long-running job: a micro-batch every five seconds, so rules and
# dimensions read per batch are never older than that.
LIVE = {"processingTime": "5 seconds"}


def write_batch(df: DataFrame, path: str, batch_id: int, partition_cols: tuple[str, ...] = ()) -> None:
    """Write one micro-batch as the partition ``batch_id=<n>`` of ``path``.

    A batch that runs again after a failure replaces its partition.  Readers see the partition as a whole once it is
    done; a stream that had read it before meets the same rows again, which ``once_per_seq`` drops.
    """
    (df.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id", *partition_cols).parquet(path))


def layer_schema(spark: SparkSession, layer: str, *more: str) -> T.StructType:
    """The schema of a warehouse layer, worked out from the raw tables' schemas without reading anything.

    ``more`` names time columns that only the streams keep.
    """
    tables = Layers(spark, "", {name: spark.createDataFrame([], schema) for name, schema in SCHEMAS.items()})
    tables.use("logs", tables.logs)
    tables.use("routed", tables.routed)
    known = getattr(tables, layer).schema
    return T.StructType([*known, *(T.StructField(name, T.TimestampType()) for name in more if name not in known.names)])


def read_stored(spark: SparkSession, root: str, name: str) -> DataFrame:
    """All rows that streams have written to the table ``name``, a warehouse layer; none if it has no files yet."""
    return (spark.read.schema(layer_schema(spark, name)).option("recursiveFileLookup", "true")
            .parquet(ensure_folder(spark, f"{root}/{name}")))


def stored_stream(spark: SparkSession, root: str, name: str, layer: str | None = None) -> DataFrame:
    """The table ``name`` that another stream writes, as a stream that takes whole micro-batches of it.

    It has the columns of the warehouse layer of that name, or of ``layer``, and ``recv_time``.
    """
    return follow(spark, f"{root}/{name}", layer_schema(spark, layer or name, "recv_time"))


def _get(obj, name):
    return obj.get(name) if isinstance(obj, dict) else getattr(obj, name, None)


def dropped_as_late(progress: list) -> int:
    """Rows the stateful operators dropped as late over the given progress reports."""
    return sum(int(_get(op, "numRowsDroppedByWatermark") or 0)
               for p in progress for op in (_get(p, "stateOperators") or []))


def run_to_end(query: StreamingQuery) -> list:
    """Wait for an ``availableNow`` query to drain its input; re-raise its failure.

    Returns the progress reports; rows dropped as late are logged.
    """
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    progress = list(query.recentProgress)
    late = dropped_as_late(progress)
    if late:
        log.warning("stream %s dropped %d rows as late", query.name, late)
    return progress


def start_sized(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    """Start a stream with at most two shuffle partitions for each core, as a trigger takes one file for each.

    A stream keeps the settings it starts with, so the session's own are put back at once.
    """
    key = "spark.sql.shuffle.partitions"
    own = spark.conf.get(key)
    spark.conf.set(key, min(int(own), 2 * spark.sparkContext.defaultParallelism))
    try:
        return writer.start()
    finally:
        spark.conf.set(key, own)


def run_sink(df: DataFrame, name: str, root: str, trigger: dict | None = None):
    """Run a streaming frame into the table ``<root>/<name>`` by Spark's own file sink, which writes every row once.

    With the default trigger the call returns the progress reports once the input is drained; with another trigger (e.g.
    ``LIVE``) it returns the running query.
    """
    return _run(df.writeStream.queryName(name).outputMode("append").format("parquet").option("path", f"{root}/{name}"),
                df.sparkSession, name, root, trigger)


def run_batches(df: DataFrame, name: str, root: str, handle: Callable[[DataFrame, int], None], trigger: dict | None = None):
    """Run a streaming frame, handing every micro-batch and its number to ``handle``; returns as ``run_sink`` does."""
    return _run(df.writeStream.queryName(name).outputMode("append").foreachBatch(handle), df.sparkSession, name, root, trigger)


def _run(writer: DataStreamWriter, spark: SparkSession, name: str, root: str, trigger: dict | None):
    query = start_sized(spark, writer.option("checkpointLocation", f"{root}/_checkpoints/{name}").trigger(**(trigger or DRAIN)))
    return run_to_end(query) if trigger in (None, DRAIN) else query
