"""The stored warehouse: every layer written once, partitioned by day.

``backfill`` rebuilds all layers from the raw tables in dependency order.
Each layer is written as a parquet table partitioned by ``dt`` (the UTC day
of its event time) and read back before the next layer is built from it, so
the expensive steps (parsing, routing, applying dimension changes) run once
and the lineage of every later layer starts at a stored table.  Writes
replace only the days they carry (dynamic partition overwrite): re-running a
day after a failure leaves the table as one clean run would.

``daily_dashboard`` answers every dashboard report of one day from the stored
summary tables; the day filter on ``dt`` prunes to one partition per table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemart.functions.timecols import utc_day, utc_day_of_ms
from tidemart.operators import changes, dimensions, logs, reports, spans
from tidemart.plans.layers import Layers
from tidemart.session import run_dir


def write_by_day(df: DataFrame, path: str, day: Column | None, together: bool = False) -> None:
    """Write ``df`` partitioned by ``dt = day``, replacing only the days it carries.

    Rows are brought together by day first, so files follow the size of a day and not the number of tasks; Spark splits
    large days over several tasks.  Rows that are ``together`` already, as they are read row by row from a table stored by
    the same day, are written without a shuffle.
    """
    out = df if day is None else df.withColumn("dt", day)
    if day is not None and not together:
        out = out.hint("rebalance", "dt")
    writer = out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    (writer.partitionBy("dt") if day is not None else writer).parquet(path)


class Warehouse:
    """The stored layers below one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def store(self, name: str, df: DataFrame, day: Column | None = None, together: bool = False) -> DataFrame:
        """Write a layer and return the stored table (lineage starts here)."""
        write_by_day(df, self.path(name), day, together)
        return self.read(name)

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))


def _day_of_ts() -> Column:
    return utc_day_of_ms(F.col("ts"))
SUMMARIES = ("visitor_stats", "page_stats", "product_stats", "province_stats", "keyword_stats")


def backfill(spark: SparkSession, base_dir: str, root: str) -> Warehouse:
    """Rebuild every layer of ``base_dir``'s raw tables below ``root``."""
    wh = Warehouse(spark, root)
    L = Layers(spark, base_dir)
    # Clickstream: parse once, then derive the detail tables from the stored parse.
    parsed = wh.store("dwd_parsed_logs", L.parsed_logs, _day_of_ts()).drop("dt")
    L.use("parsed_logs", parsed)
    wh.store("dwd_log_rejects", logs.log_rejects(parsed))
    repaired = wh.store("dwd_logs", L.logs, _day_of_ts()).drop("dt")
    L.use("logs", repaired)
    wh.store("dwd_clean_logs", L.clean_logs, _day_of_ts(), together=True)
    wh.store("dwd_start_logs", L.start_logs, _day_of_ts(), together=True)
    L.use("page_logs", wh.store("dwd_page_logs", L.page_logs, _day_of_ts(), together=True).drop("dt"))
    L.use("display_logs", wh.store("dwd_display_logs", L.display_logs, _day_of_ts(), together=True).drop("dt"))
    # Change feed: parse and route once; facts by sink table, dimensions as one snapshot.  Only rejects need their text.
    text = F.when(F.col("reason").isNotNull(), F.col("value"))
    parsed_changes = wh.store("ods_parsed_changes", L.parsed_changes.withColumn("value", text))
    L.use("parsed_changes", parsed_changes)
    wh.store("ods_change_rejects", changes.change_rejects(parsed_changes))
    routed = L.routed
    write_routed = routed.hint("rebalance", "kind", "sink_table").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    write_routed.partitionBy("kind", "sink_table").parquet(wh.path("dwd_routed"))
    L.use("routed", wh.read("dwd_routed").select(*changes.ROUTED_COLUMNS))
    # Stored by table, so a lookup of one dimension reads only its folder.
    L.snapshot.write.mode("overwrite").partitionBy("sink_table").parquet(wh.path("dim_snapshot"))
    L.use("snapshot", wh.read("dim_snapshot").select("sink_table", "id", "row"))
    # Derived detail.
    L.use("order_wide", wh.store("dwm_order_wide", L.order_wide, F.col("create_date")).drop("dt"))
    L.use("payment_wide", wh.store("dwm_payment_wide", L.payment_wide, utc_day(F.col("payment_time"))).drop("dt"))
    L.use("unique_visits", wh.store("dwm_unique_visits", L.unique_visits, F.col("day")).drop("dt"))
    L.use("bounces", wh.store("dwm_bounces", L.bounces, _day_of_ts()).drop("dt"))
    # The five summaries, by the day their window starts.
    by_stt = utc_day(F.col("stt"))
    L.use("product_stats", wh.store("dws_product_stats", L.product_stats, by_stt).drop("dt"))
    for name in ("visitor_stats", "page_stats", "province_stats", "search_keyword_stats"):
        L.use(name, wh.store(f"dws_{name}", getattr(L, name), by_stt).drop("dt"))
    wh.store("dws_keyword_stats", L.keyword_stats, by_stt)
    return wh


STORED = ("dwd_parsed_logs", "dwd_log_rejects", "dwd_logs", "dwd_clean_logs", "dwd_start_logs", "dwd_page_logs",
          "dwd_display_logs", "ods_change_rejects", "dwd_routed", "dim_snapshot", "dwm_order_wide",
          "dwm_payment_wide", "dwm_unique_visits", "dwm_bounces", "dws_product_stats", "dws_visitor_stats",
          "dws_page_stats", "dws_province_stats", "dws_search_keyword_stats", "dws_keyword_stats")


def table_counts(wh: Warehouse) -> DataFrame:
    """Rows per stored table and day (``dt`` null for tables not split by day)."""
    parts = []
    for name in STORED:
        t = wh.read(name)
        dt = F.col("dt") if "dt" in t.columns else F.lit(None).cast("date")
        parts.append(t.groupBy(dt.alias("dt")).agg(F.count(F.lit(1)).alias("rows"))
                     .select(F.lit(name).alias("table"), "dt", "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def dashboard(wh: Warehouse, day: str = reports.DEFAULT_DAY) -> DataFrame:
    """Every dashboard report of ``day`` from the stored summaries."""
    product = wh.read("dws_product_stats")
    return report_rows(day, product, product, product, wh.read("dws_keyword_stats"), wh.read("dws_province_stats"), wh.read("dws_visitor_stats"))


def report_rows(day, spus: DataFrame, categories: DataFrame, brands: DataFrame, keywords: DataFrame, provinces: DataFrame,
                visitor: DataFrame) -> DataFrame:
    """Every dashboard report of ``day`` as ``(day, report, row)`` with the row as JSON.

    Product families, categories and brands may come from one summary or each from its own.
    """
    made = {
        "gmv": reports.gmv(spus, day),
        "top_spus": reports.top_spus(spus, day),
        "top_categories": reports.top_categories(categories, day),
        "top_brands": reports.top_brands(brands, day),
        "top_keywords": reports.top_keywords(keywords, day),
        "sales_by_province": reports.sales_by_province(provinces, day),
        "visitors_by_type": reports.visitors_by_type(visitor, day),
        "visitor_ratios": reports.visitor_ratios(visitor, day),
        "new_vs_returning": reports.new_vs_returning(visitor, day),
        "hourly_traffic": reports.hourly_traffic(visitor, day),
        "hourly_traffic_filled": reports.hourly_traffic_filled(visitor, day),
        "total_pv": reports.total_pv(visitor, day),
        "total_uv": reports.total_uv(visitor, day),
    }
    parts = [df.select(F.lit(name).alias("report"), F.to_json(F.struct(*df.columns)).alias("row"))
             for name, df in made.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(F.lit(str(day)).cast("date").alias("day"), "report", "row")


# -- queries -------------------------------------------------------------------
def warehouse_backfill(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rebuild all layers from raw and list rows per stored table and day."""
    return table_counts(backfill(spark, base_dir, run_dir(spark, "warehouse")))


def daily_dashboard(spark: SparkSession, base_dir: str, day: str = reports.DEFAULT_DAY) -> DataFrame:
    """Backfill the warehouse, then every report of ``day`` from the stored summaries."""
    return dashboard(backfill(spark, base_dir, run_dir(spark, "warehouse")), day)


def orders_over_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store a summary of orders and buyers per day and product family, and answer every span of days from it alone."""
    wh, L = Warehouse(spark, run_dir(spark, "order_spans")), Layers(spark, base_dir)
    L.share("routed")
    summary = spans.daily_members(L.order_wide, dimensions.typed_sku(L.lookup_snapshot))
    return spans.over_spans(wh.store("dws_daily_members", summary, F.col("day")))


def summary_replay_idempotence(spark: SparkSession, base_dir: str, day: str = reports.DEFAULT_DAY) -> DataFrame:
    """Store the visitor summary, retry the writes of one day, read the table back.

    The retry replaces the day's partition, so the stored rows are those of
    one clean run.
    """
    wh = Warehouse(spark, run_dir(spark, "summary_replay"))
    by_stt = utc_day(F.col("stt"))
    wh.store("dws_visitor_stats", Layers(spark, base_dir).visitor_stats, by_stt)
    # The retried batch is recomputed from raw, as a failed job's rerun would be.
    retried = Layers(spark, base_dir).of_day(day).visitor_stats.where(by_stt == F.lit(day).cast("date"))
    wh.store("dws_visitor_stats", retried, by_stt)
    return wh.read("dws_visitor_stats").drop("dt")
