"""The log job as a stream: clean, repair the new flag with kept state, split.

Each micro-batch of raw lines is parsed and cleaned with the batch
operators.  The new-visitor state is one row per device that ever claimed to
be new: the UTC day of its first claim in topic order.  It lives in a keyed
table partitioned by the batch that added the row, so a micro-batch reads the
state of all earlier batches only and a replayed batch sees exactly what it
saw the first time.  Outputs are written once per batch id, which with the
stream checkpoint makes every output exactly-once.  Copies of a message are dropped, also across micro-batches.

Output tables below ``root``: ``clean_logs``, ``start_logs``, ``page_logs``,
``display_logs``, ``log_rejects``, ``first_visits`` (the batch's first visit start
of each device and day) and the state table ``new_visitor_state``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemart.operators import logs, visits
from tidemart.sources.tables import APP_LOG
from tidemart.sources.topics import ensure_folder, once_per_seq, read_topic
from tidemart.streaming.runner import read_stored, run_batches, write_batch

STATE_SCHEMA = T.StructType([T.StructField("mid", T.StringType()), T.StructField("first_new_day", T.DateType()),
                             T.StructField("batch_id", T.LongType())])


def _state(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(STATE_SCHEMA).parquet(ensure_folder(spark, path))


def clean_batch(spark: SparkSession, batch: DataFrame, batch_id: int, root: str) -> None:
    """Process one micro-batch of raw lines into the output tables."""
    state_path = f"{root}/new_visitor_state"
    line = F.when(F.col("reason").isNotNull(), F.col("line"))  # only rejects need their text
    parsed = logs.parse_lines(batch, distinct=True).withColumn("line", line).persist()
    try:
        known = _state(spark, state_path).where(F.col("batch_id") < batch_id)
        fresh = logs.first_claims_in_order(parsed).join(known, "mid", "left_anti")
        write_batch(fresh, state_path, batch_id)
        state = _state(spark, state_path).where(F.col("batch_id") <= batch_id)
        repaired = logs.repair_new_flag(parsed, state.select("mid", "first_new_day"))
        pages = logs.page_logs(repaired)
        write_batch(logs.clean_logs(repaired), f"{root}/clean_logs", batch_id)
        write_batch(logs.start_logs(repaired), f"{root}/start_logs", batch_id)
        write_batch(pages.select(*logs.PAGE_COLUMNS, "recv_time"), f"{root}/page_logs", batch_id)
        write_batch(visits.unique_visits(pages), f"{root}/first_visits", batch_id)
        write_batch(logs.display_logs(pages), f"{root}/display_logs", batch_id)
        write_batch(logs.log_rejects(parsed), f"{root}/log_rejects", batch_id)
    finally:
        parsed.unpersist()


def run_log_job(spark: SparkSession, topic: str, root: str, files_per_batch: int | None = None, trigger: dict | None = None):
    """Run the log stream over the raw log topic; outputs and checkpoint go below ``root``."""
    return run_batches(once_per_seq(read_topic(spark, topic, APP_LOG, files_per_batch)), "log_cleaning", root,
                       lambda batch, batch_id: clean_batch(spark, batch, batch_id, root), trigger)


def output(spark: SparkSession, root: str, name: str) -> DataFrame:
    """All rows of an output table of the log stream."""
    return read_stored(spark, root, name)
