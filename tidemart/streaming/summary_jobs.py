"""The 10-second summary jobs as streams of partial sums.

A micro-batch is summed up by window and stored as it is; reading a summary adds up what its micro-batches found.  So no
window has to close, no row is too late to count, and the size of the micro-batches changes nothing.  Province and
product names are looked up for every micro-batch, from the dimension rows as they are then.  Each summary is stored by
micro-batch and day, with the time it was loaded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemart.functions.timecols import WINDOW_MS, utc_day
from tidemart.operators import dimensions, facts, keywords, stats
from tidemart.sources.topics import ensure_folder, follow, once_per_seq
from tidemart.streaming import dimension_job
from tidemart.streaming.change_job import fact_stream
from tidemart.streaming.runner import run_batches, stored_stream, write_batch

SKU_NAMES = "sku_name string, sku_price decimal(16,2), spu_id long, spu_name string, tm_id long, tm_name string, category3_id long, category3_name string"
PROVINCE_NAMES = "province_name string, area_code string, iso_code string, iso_3166_2 string"
# What a micro-batch adds to each summary: rows like those it was summed up from, with their window's start as their time.
STORED = {
    "visitor_stats": "_t timestamp, vc string, ch string, ar string, is_new string, uv_ct long, pv_ct long, sv_ct long, uj_ct long, dur_sum long",
    "page_stats": "event_time timestamp, page_id string, is_new string, pv_ct long, dur_sum long, dur_ct long",
    "province_stats": f"create_time timestamp, province_id long, order_id long, split_total_amount decimal(26,2), {PROVINCE_NAMES}",
    "product_stats": "_t timestamp, sku_id long, order_id long, display_ct long, click_ct long, cart_ct long, order_sku_num long, "
                     "order_amount decimal(26,2), order_ct long, payment_amount decimal(26,2), refund_ct long, refund_amount decimal(26,2), "
                     f"comment_ct long, good_comment_ct long, {SKU_NAMES}",
    "search_keyword_stats": "event_time timestamp, keyword string, ct long",
    "product_keyword_stats": "keyword string, ct long, source string, stt timestamp, edt timestamp",
}


def _store(sums: DataFrame, root: str, name: str, time_col: str, batch_id: int) -> None:
    dated = sums.withColumns({"dt": utc_day(F.col(time_col)), "load_time": F.current_timestamp()})
    write_batch(dated, f"{root}/{name}", batch_id, ("dt",))


def hour_number(time: Column) -> Column:
    """Hours since 1970 UTC."""
    return F.floor(F.unix_seconds(time) / 3600)


def _time_of(name: str) -> str:
    return next(part.split()[0] for part in STORED[name].split(", ") if part.endswith(" timestamp"))


def stored_sums(spark: SparkSession, root: str, name: str, hours: list[int] | None = None) -> DataFrame:
    """The partial sums of a summary, with ``batch_id``, day ``dt`` and ``load_time``; all, or those of some hours."""
    schema = f"{STORED[name]}, load_time timestamp, batch_id long, dt date"
    found = spark.read.schema(schema).parquet(ensure_folder(spark, f"{root}/{name}"))
    if hours is None:
        return found
    days = sorted({hour // 24 for hour in hours})
    return found.where(F.unix_date("dt").isin(days) & hour_number(F.col(_time_of(name))).isin(hours))


def touched_hours(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The hours that new partial sums of a summary belong to, as a stream: ``hour_number``."""
    return follow(spark, f"{root}/{name}", stored_sums(spark, root, name).drop("batch_id", "dt").schema).select(
        hour_number(F.col(_time_of(name))).alias("hour_number"))


def _pages(spark: SparkSession, root: str) -> DataFrame:
    return once_per_seq(stored_stream(spark, root, "page_logs"))


def run_visitor_stats(spark: SparkSession, root: str, trigger: dict | None = None):
    """Sum up page logs, visits and bounces."""
    events = stats.visitor_events(_pages(spark, root), stored_stream(spark, root, "unique_visits"), stored_stream(spark, root, "bounces"))

    def add(batch: DataFrame, batch_id: int) -> None:
        _store(stats.partial_sums(batch, "_t", stats.VISITOR_KEYS, stats.VISITOR_MEASURES), root, "visitor_stats", "_t", batch_id)

    return run_batches(events, "visitor_stats", root, add, trigger)


def run_page_stats(spark: SparkSession, root: str, trigger: dict | None = None):
    def add(batch: DataFrame, batch_id: int) -> None:
        _store(stats.partial_sums(batch, "event_time", stats.PAGE_KEYS, stats.PAGE_MEASURES), root, "page_stats", "event_time", batch_id)

    return run_batches(stats.page_events(_pages(spark, root)), "page_stats", root, add, trigger)


def run_search_keyword_stats(spark: SparkSession, root: str, trigger: dict | None = None):
    def add(batch: DataFrame, batch_id: int) -> None:
        _store(stats.partial_sums(batch, "event_time", ["keyword"], ["ct"]), root, "search_keyword_stats", "event_time", batch_id)

    return run_batches(keywords.search_tokens(_pages(spark, root)), "search_keyword_stats", root, add, trigger)


def run_province_stats(spark: SparkSession, root: str, trigger: dict | None = None):
    """Sum up order lines; orders are kept apart, so that each counts once in its window."""
    wide = stored_stream(spark, root, "order_wide").select("create_time", "province_id", "order_id", "split_total_amount")

    def add(batch: DataFrame, batch_id: int) -> None:
        sums = stats.partial_sums(batch, "create_time", ["province_id", "order_id"], ["split_total_amount"])
        _store(dimensions.enrich_provinces(sums, dimension_job.current_rows(spark, root)), root, "province_stats", "create_time", batch_id)

    return run_batches(wide, "province_stats", root, add, trigger)


def run_product_stats(spark: SparkSession, root: str, trigger: dict | None = None):
    """Sum up what happens to SKUs in the clickstream and in six fact streams, and from that the keywords of products."""
    def fact(sink_table: str) -> DataFrame:
        return once_per_seq(fact_stream(spark, root, sink_table))

    events = stats.product_events(
        once_per_seq(stored_stream(spark, root, "display_logs"), ("seq", "pos")), _pages(spark, root), facts.typed_carts(fact("dwd_cart_info")),
        stored_stream(spark, root, "order_wide"), stored_stream(spark, root, "payment_wide"),
        facts.typed_refunds(fact("dwd_order_refund_info")), facts.typed_comments(fact("dwd_comment_info")))

    def add(batch: DataFrame, batch_id: int) -> None:
        sums = stats.partial_sums(batch, "_t", ["sku_id", "order_id"], stats.PRODUCT_MEASURES)
        _store(dimensions.enrich_products(sums, dimension_job.current_rows(spark, root)), root, "product_stats", "_t", batch_id)
        stored = stored_sums(spark, root, "product_stats").where(F.col("batch_id") == batch_id)
        windows = stored.withColumns({"stt": F.col("_t"), "edt": F.timestamp_millis(F.unix_millis("_t") + WINDOW_MS)})
        _store(keywords.product_keyword_stats(windows), root, "product_keyword_stats", "stt", batch_id)

    return run_batches(events, "product_stats", root, add, trigger)


def _latest_names(sums: DataFrame, totals: DataFrame, time_col: str, key: str, names: str) -> DataFrame:
    """``totals`` with the names that each key had when its window was last added to."""
    columns = [part.split()[0] for part in names.split(", ")]
    found = sums.groupBy(F.col(time_col).alias("stt"), key).agg(F.max_by(F.struct(*columns), "batch_id").alias("n"))
    return totals.join(found.select("stt", key, "n.*"), ["stt", key])


def read_summary(spark: SparkSession, root: str, name: str, hours: list[int] | None = None) -> DataFrame:
    """A summary as the batch job gives it, added up from all that is stored; whole, or only some of its hours."""
    if name == "keyword_stats":
        search = keywords.search_keyword_totals(stored_sums(spark, root, "search_keyword_stats", hours))
        return keywords.keyword_stats(search, stored_sums(spark, root, "product_keyword_stats", hours))
    sums = stored_sums(spark, root, name, hours)
    if name == "province_stats":
        return _latest_names(sums, stats.province_measures(sums), "create_time", "province_id", PROVINCE_NAMES).select(*stats.PROVINCE_COLUMNS)
    if name == "product_stats":
        return _latest_names(sums, stats.product_measures(sums), "_t", "sku_id", SKU_NAMES).select(*stats.PRODUCT_COLUMNS)
    return {"visitor_stats": stats.visitor_totals, "page_stats": stats.page_totals,
            "search_keyword_stats": keywords.search_keyword_totals}[name](sums)


def daily_totals(spark: SparkSession, root: str) -> DataFrame:
    """One row per UTC day found in any of the stored summaries, with the day's sums; missing ones are 0."""
    wanted = {
        "visitor_stats": {m: m for m in stats.VISITOR_MEASURES},
        "product_stats": {m: m for m in ("display_ct", "click_ct", "cart_ct", "order_sku_num", "order_amount", "payment_amount",
                                         "refund_amount", "comment_ct")},
        "province_stats": {"province_amount": "split_total_amount"}, "page_stats": {"page_pv_ct": "pv_ct"},
        "search_keyword_stats": {"search_ct": "ct"}}
    names = [name for found in wanted.values() for name in found]
    days = None
    for table, found in wanted.items():
        sums = stored_sums(spark, root, table)
        if table == "province_stats":
            sums = sums.where("province_id is not null")
        part = sums.groupBy(F.col("dt").alias("day")).agg(*[F.sum(column).alias(name) for name, column in found.items()])
        days = part if days is None else days.unionByName(part, allowMissingColumns=True)
    days = days.groupBy("day").agg(*[F.sum(name).alias(name) for name in names])
    return days.select("day", *[F.coalesce(F.col(n).cast("decimal(38,2)" if n.endswith("amount") else "bigint"), F.lit(0)).alias(n)
                                for n in names])
