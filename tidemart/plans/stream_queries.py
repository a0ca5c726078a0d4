"""The stream jobs as queries of ``(spark, base_dir)``.

Each function lands the raw tables of ``base_dir`` as topics in a fresh run
folder below the shared checkpoint folder, runs the stream jobs to the end of
their input (``availableNow``) and returns what they stored.  Downstream jobs
read the upstream outputs as streams, the way they run side by side in
production.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemart.operators import changes, facts, history, keywords, logs, orders
from tidemart.operators.visits import BOUNCE_COLUMNS
from tidemart.session import run_dir
from tidemart.sources.tables import DIM_COLUMNS, read_table
from tidemart.sources.topics import files_per_trigger, replay_as_topic, seq_bounds
from tidemart.streaming import change_job, dimension_job, log_job, order_jobs, rollup_job, summary_jobs, visit_jobs
from tidemart.streaming.runner import read_stored


def _log_stream(spark: SparkSession, base_dir: str, root: str) -> None:
    """Land app_log as a topic and run the log stream."""
    replay_as_topic(read_table(spark, base_dir, "app_log"), f"{root}/landed/app_log")
    log_job.run_log_job(spark, f"{root}/landed/app_log", root)


def stream_log_cleaning(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean logs written by the log stream, the new flag following arrival order."""
    root = run_dir(spark, "stream_log_cleaning")
    _log_stream(spark, base_dir, root)
    return log_job.output(spark, root, "clean_logs").select(*logs.CLEAN_COLUMNS)


def restart_log_cleaning(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the log stream over the first half of the topic, stop, add the rest, resume.

    The second run resumes from the first run's checkpoint and state table;
    the output holds every message once.
    """
    root = run_dir(spark, "restart_log_cleaning")
    raw = read_table(spark, base_dir, "app_log")
    topic = f"{root}/landed/app_log"
    median = seq_bounds(raw, 2)
    cut = F.col("seq") < F.lit(median[0]) if median else F.lit(True)
    for half in (cut, ~cut):
        replay_as_topic(raw.where(half), topic)
        log_job.run_log_job(spark, topic, root)
    return log_job.output(spark, root, "clean_logs").select("seq", "mid", "is_new", "kind", "page_id", "ts")


def _change_stream(spark: SparkSession, base_dir: str, root: str, batches: int = 1, load_edits=None) -> None:
    """Land db_changes as a topic and run the change stream, re-reading the rules for every micro-batch.

    There are at least ``batches`` micro-batches, and more where one would be too large.
    """
    files = replay_as_topic(read_table(spark, base_dir, "db_changes"), f"{root}/landed/db_changes", batches)
    landed = {name: read_table(spark, base_dir, name) for name in DIM_COLUMNS}
    change_job.run_change_job(spark, f"{root}/landed/db_changes", root, lambda: read_table(spark, base_dir, "table_process"), landed,
                              files_per_batch=max(1, min(files // batches, files_per_trigger(spark))), load_edits=load_edits)


def stream_change_routing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Routed rows written by the change stream (facts and dimension changes)."""
    root = run_dir(spark, "stream_change_routing")
    _change_stream(spark, base_dir, root)
    return change_job.routed_rows(spark, root)


def dimension_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every version of every dimension row, folded forward by the change stream in several micro-batches."""
    root = run_dir(spark, "dimension_history")
    _change_stream(spark, base_dir, root, batches=3)
    return dimension_job.versions(spark, root)


def evolving_dimensions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The dimension tables at the end of a feed during which the routing rules were edited."""
    root = run_dir(spark, "evolving_dimensions")
    _change_stream(spark, base_dir, root, 2, lambda: read_table(spark, base_dir, "table_process_changes"))
    return dimension_job.full_rows(spark, root)


def order_lines_as_sold(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order lines with price, brand and category as they stood when the line arrived, from the stored history."""
    root = run_dir(spark, "order_lines_as_sold")
    _change_stream(spark, base_dir, root)
    lines = facts.typed_order_lines(change_job.fact_rows(spark, root, "dwd_order_detail"))
    return history.lines_as_sold(lines, dimension_job.versions(spark, root))


def dim_table_creation(spark: SparkSession, base_dir: str) -> DataFrame:
    """The columns of the empty dimension tables that the change stream creates before it stores a change."""
    rules = read_table(spark, base_dir, "table_process")
    stored = change_job.ensure_dim_tables(spark, rules, run_dir(spark, "dim_table_creation"))
    found = spark.createDataFrame([(table, f.name, f.dataType.simpleString()) for table, schema in stored.items() for f in schema],
                                  "sink_table string, column_name string, column_type string")
    keys = changes.dim_table_columns(rules)
    return found.join(keys, ["sink_table", "column_name"]).select("sink_table", "column_name", "column_type", "is_key")


def stream_unique_visits(spark: SparkSession, base_dir: str) -> DataFrame:
    """One visit per device and UTC day from the streamed page logs."""
    root = run_dir(spark, "stream_unique_visits")
    _log_stream(spark, base_dir, root)
    visit_jobs.run_unique_visits(spark, root)
    return read_stored(spark, root, "unique_visits").select("mid", "day", "seq", "ts")


def _bounces(spark: SparkSession, root: str) -> None:
    """Run the bounce stream to the end of its source, and then close what it still waits for."""
    visit_jobs.run_bounces(spark, root)
    visit_jobs.close_windows(spark, root)
    visit_jobs.run_bounces(spark, root)


def stream_bounces(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every bounce of the streamed page logs, the last ones found when the source has ended."""
    root = run_dir(spark, "stream_bounces")
    _log_stream(spark, base_dir, root)
    _bounces(spark, root)
    return read_stored(spark, root, "bounces").select(*BOUNCE_COLUMNS)


def stream_order_wide(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order-wide rows of the stream-stream interval join."""
    root = run_dir(spark, "stream_order_wide")
    _change_stream(spark, base_dir, root)
    order_jobs.run_order_wide(spark, root)
    return read_stored(spark, root, "order_wide").select(
        "order_seq", "line_seq", "detail_id", "order_id", "sku_id", "sku_num", "split_total_amount", "province_id",
        "create_time")


def order_wide_store(spark: SparkSession, base_dir: str) -> DataFrame:
    """The keyed store of order lines, upserted by the order-wide stream."""
    root = run_dir(spark, "order_wide_store")
    _change_stream(spark, base_dir, root, batches=2)
    order_jobs.run_order_wide(spark, root)
    order_jobs.run_order_store(spark, root)
    return order_jobs.read_lines(spark, f"{root}/order_lines").select(*orders.STORE_COLUMNS)


def stream_payment_wide(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payments joined to the order-wide rows of their order, whichever arrives first."""
    root = run_dir(spark, "stream_payment_wide")
    _change_stream(spark, base_dir, root)
    order_jobs.run_order_wide(spark, root)
    order_jobs.run_payment_wide(spark, root)
    return read_stored(spark, root, "payment_wide")


def stream_province_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Province windows with names from the current dimensions."""
    root = run_dir(spark, "stream_province_stats")
    _change_stream(spark, base_dir, root)
    order_jobs.run_order_wide(spark, root)
    summary_jobs.run_province_stats(spark, root)
    return summary_jobs.read_summary(spark, root, "province_stats").select(
        "stt", "edt", "province_id", "province_name", "order_amount", "order_count")


def stream_page_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Page windows over the streamed page logs."""
    root = run_dir(spark, "stream_page_stats")
    _log_stream(spark, base_dir, root)
    summary_jobs.run_page_stats(spark, root)
    return summary_jobs.read_summary(spark, root, "page_stats")


def stream_search_keyword_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Search keyword windows over the streamed page logs."""
    root = run_dir(spark, "stream_search_keyword_stats")
    _log_stream(spark, base_dir, root)
    summary_jobs.run_search_keyword_stats(spark, root)
    return summary_jobs.read_summary(spark, root, "search_keyword_stats").select(*keywords.KEYWORD_COLUMNS)


def _visitor_streams(spark: SparkSession, root: str) -> None:
    visit_jobs.run_unique_visits(spark, root)
    _bounces(spark, root)
    summary_jobs.run_visitor_stats(spark, root)


def stream_visitor_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Visitor windows over the page, visit and bounce streams."""
    root = run_dir(spark, "stream_visitor_stats")
    _log_stream(spark, base_dir, root)
    _visitor_streams(spark, root)
    return summary_jobs.read_summary(spark, root, "visitor_stats")


def _product_streams(spark: SparkSession, root: str) -> None:
    order_jobs.run_order_wide(spark, root)
    order_jobs.run_payment_wide(spark, root)
    summary_jobs.run_product_stats(spark, root)


def stream_product_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Product windows over the clickstream and six fact streams, with current dimension names."""
    root = run_dir(spark, "stream_product_stats")
    _log_stream(spark, base_dir, root)
    _change_stream(spark, base_dir, root)
    _product_streams(spark, root)
    return summary_jobs.read_summary(spark, root, "product_stats")


def stream_keyword_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keywords of searches and of products, stored by two streams and read as one table."""
    root = run_dir(spark, "stream_keyword_stats")
    _log_stream(spark, base_dir, root)
    _change_stream(spark, base_dir, root)
    _product_streams(spark, root)
    summary_jobs.run_search_keyword_stats(spark, root)
    return summary_jobs.read_summary(spark, root, "keyword_stats").select(*keywords.KEYWORD_COLUMNS)


def run_warehouse(spark: SparkSession, root: str) -> None:
    """Run every job behind the log and change streams over what these have written since the last run."""
    _product_streams(spark, root)
    _visitor_streams(spark, root)
    order_jobs.run_order_store(spark, root)
    summary_jobs.run_province_stats(spark, root)
    summary_jobs.run_page_stats(spark, root)
    summary_jobs.run_search_keyword_stats(spark, root)


def realtime_warehouse(spark: SparkSession, base_dir: str) -> DataFrame:
    """All jobs as chained streams, from both raw feeds to the five stored summaries; one row of totals per day."""
    root = run_dir(spark, "realtime_warehouse")
    _log_stream(spark, base_dir, root)
    _change_stream(spark, base_dir, root)
    run_warehouse(spark, root)
    return summary_jobs.daily_totals(spark, root)


def dashboard_rollups(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored hourly rollups that every dashboard report reads, kept up to date behind the summary streams."""
    root = run_dir(spark, "dashboard_rollups")
    _log_stream(spark, base_dir, root)
    _change_stream(spark, base_dir, root)
    run_warehouse(spark, root)
    rollup_job.run_rollups(spark, root)
    return rollup_job.read_rollups(spark, root).select(*rollup_job.COLUMNS)
