"""Every named query as a function of ``(spark, base_dir)``.

Each function reads the raw tables of ``base_dir``, wires the operators and
returns a lazy DataFrame.  Only queries that read a parsed feed several times
run a job at once, to checkpoint it.  Report queries take the day and the list length as keyword arguments with the
dashboard defaults.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemart.functions.timecols import utc_day, utc_day_of_ms
from tidemart.operators import (changes, customers, dimensions, facts, journeys, keywords, logs, offers, orders, reports, sales, stats,
                                visits)
from tidemart.plans.layers import Layers
from tidemart.sources.tables import read_table

DAY = reports.DEFAULT_DAY


# -- change feed ---------------------------------------------------------------
def change_routing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid changes routed by the rule table to a fact stream or a dimension table."""
    changes.require_rules(read_table(spark, base_dir, "table_process"))
    return Layers(spark, base_dir).routed


def change_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Change records that fail validation, with the reason."""
    return changes.change_rejects(Layers(spark, base_dir).parsed_changes)


def unrouted_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid changes that no usable rule routes, per source table and operation."""
    L = Layers(spark, base_dir)
    return changes.unrouted_changes(L.valid_changes, L.table("table_process"))


def ensure_dim_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """The dimension tables the insert rules require (name, key, string columns)."""
    return changes.dim_table_specs(read_table(spark, base_dir, "table_process"))


def dimension_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dimension tables after the feed: one row map per (table, id)."""
    return Layers(spark, base_dir).snapshot


def current_sku_dim(spark: SparkSession, base_dir: str) -> DataFrame:
    """The current SKU dimension, typed."""
    return dimensions.typed_sku(Layers(spark, base_dir).lookup_snapshot).select(
        "id", "spu_id", "price", "sku_name", "sku_desc", "weight", "tm_id", "category3_id", "create_time")


def _fact(name: str):
    def query(spark: SparkSession, base_dir: str) -> DataFrame:
        return getattr(facts, name)(Layers(spark, base_dir).routed)
    query.__name__ = name
    query.__doc__ = f"The {name.replace('typed_', '').replace('_', ' ')} fact stream, typed."
    return query


typed_orders = _fact("typed_orders")
typed_order_lines = _fact("typed_order_lines")
typed_payments = _fact("typed_payments")
typed_carts = _fact("typed_carts")
typed_refunds = _fact("typed_refunds")
typed_comments = _fact("typed_comments")
typed_line_activities = _fact("typed_line_activities")
typed_line_coupons = _fact("typed_line_coupons")


# -- wide facts ----------------------------------------------------------------
def order_wide(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order lines joined to their header within five seconds."""
    return Layers(spark, base_dir).order_wide


def payment_wide(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payments joined to every order-wide row of their order."""
    return Layers(spark, base_dir).payment_wide


def unmatched_payments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payments with no order-wide row to attach to."""
    L = Layers(spark, base_dir)
    return orders.unmatched_payments(L.payments, L.order_wide)


def attach_promotions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order-wide rows merged with their line's activity and coupon records."""
    L = Layers(spark, base_dir)
    return orders.attach_promotions(L.order_wide, facts.typed_line_activities(L.routed),
                                    facts.typed_line_coupons(L.routed))


# -- clickstream ---------------------------------------------------------------
def log_cleaning(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean logs with the repaired new flag and their kind."""
    return Layers(spark, base_dir).clean_logs


def start_logs(spark: SparkSession, base_dir: str) -> DataFrame:
    return Layers(spark, base_dir).start_logs


def page_logs(spark: SparkSession, base_dir: str) -> DataFrame:
    return Layers(spark, base_dir).page_logs


def display_logs(spark: SparkSession, base_dir: str) -> DataFrame:
    return Layers(spark, base_dir).display_logs


def log_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    return logs.log_rejects(Layers(spark, base_dir).parsed_logs)


def repair_new_flag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per claiming device: first new day, claims and repaired claims."""
    return logs.repair_counts(Layers(spark, base_dir).parsed_logs)


def session_entries(spark: SparkSession, base_dir: str) -> DataFrame:
    return Layers(spark, base_dir).session_entries


def unique_visits(spark: SparkSession, base_dir: str) -> DataFrame:
    return Layers(spark, base_dir).unique_visits


def bounces(spark: SparkSession, base_dir: str) -> DataFrame:
    return Layers(spark, base_dir).bounces


def second_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    return visits.second_pages(Layers(spark, base_dir).page_logs)


def late_log_rows(spark: SparkSession, base_dir: str, delay_ms: int = 1_000) -> DataFrame:
    return visits.late_rows(Layers(spark, base_dir).page_logs, delay_ms)


def late_order_rows(spark: SparkSession, base_dir: str, delay_ms: int = 0) -> DataFrame:
    """Order headers that a watermark on ``create_time`` with ``delay_ms`` of allowance drops.

    A header is late when its create time is more than ``delay_ms`` behind the
    newest create time of all earlier changes; the default 0 is the allowance
    of the order-wide stream.  Columns: ``seq, order_id, ts`` (epoch ms), ``behind_ms``.
    """
    heads = Layers(spark, base_dir).orders.where(F.col("create_time").isNotNull()).select(
        "seq", F.col("id").alias("order_id"), F.unix_millis("create_time").alias("ts"))
    return visits.late_rows(heads, delay_ms, key_col="order_id")


# -- summaries -----------------------------------------------------------------
def visitor_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return Layers(spark, base_dir).visitor_stats


def visitor_stats_avg(spark: SparkSession, base_dir: str) -> DataFrame:
    L = Layers(spark, base_dir)
    L.share("logs")
    return stats.visitor_stats_avg(L.page_logs, L.unique_visits, L.bounces)


def window_visits(spark: SparkSession, base_dir: str) -> DataFrame:
    return stats.window_counts(Layers(spark, base_dir).unique_visits, "uv_ct")


def window_views(spark: SparkSession, base_dir: str) -> DataFrame:
    return stats.window_views(Layers(spark, base_dir).page_logs)


def window_bounces(spark: SparkSession, base_dir: str) -> DataFrame:
    return stats.window_counts(Layers(spark, base_dir).bounces, "uj_ct")


def _visitor_metrics(how: str):
    def query(spark: SparkSession, base_dir: str) -> DataFrame:
        L = Layers(spark, base_dir)
        L.share("logs")
        return stats.join_visitor_metrics(stats.window_counts(L.unique_visits, "uv_ct"),
                                          stats.window_views(L.page_logs),
                                          stats.window_counts(L.bounces, "uj_ct"), how)
    query.__name__ = f"visitor_metrics_{how}_join"
    query.__doc__ = f"Visit, view and bounce aggregates joined ({how})."
    return query


visitor_metrics_full_join = _visitor_metrics("full")
visitor_metrics_inner_join = _visitor_metrics("inner")
visitor_metrics_left_join = _visitor_metrics("left")


def product_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return Layers(spark, base_dir).product_stats


def province_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return Layers(spark, base_dir).province_stats


def page_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return Layers(spark, base_dir).page_stats


# -- keywords ------------------------------------------------------------------
def phrase_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    return keywords.phrase_tokens(Layers(spark, base_dir).page_logs)


def phrase_tokens_dict(spark: SparkSession, base_dir: str) -> DataFrame:
    L = Layers(spark, base_dir)
    return keywords.phrase_tokens_dict(L.page_logs, L.table("segment_dict"))


def search_keyword_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return Layers(spark, base_dir).search_keyword_stats


def product_keyword_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return Layers(spark, base_dir).product_keyword_stats


def keyword_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return Layers(spark, base_dir).keyword_stats


# -- reports -------------------------------------------------------------------
def gmv_for_day(spark: SparkSession, base_dir: str, day: str = DAY) -> DataFrame:
    return reports.gmv(Layers(spark, base_dir).of_day(day).product_sales, day)


def top_spus(spark: SparkSession, base_dir: str, day: str = DAY, n: int = 10) -> DataFrame:
    return reports.top_spus(Layers(spark, base_dir).of_day(day).product_sales, day, n)


def top_categories(spark: SparkSession, base_dir: str, day: str = DAY, n: int = 4) -> DataFrame:
    return reports.top_categories(Layers(spark, base_dir).of_day(day).product_sales, day, n)


def top_brands(spark: SparkSession, base_dir: str, day: str = DAY, n: int = 20) -> DataFrame:
    return reports.top_brands(Layers(spark, base_dir).of_day(day).product_sales, day, n)


def top_keywords(spark: SparkSession, base_dir: str, day: str = DAY, n: int = 20) -> DataFrame:
    return reports.top_keywords(Layers(spark, base_dir).of_day(day).keyword_stats, day, n)


def sales_by_province(spark: SparkSession, base_dir: str, day: str = DAY) -> DataFrame:
    return reports.sales_by_province(Layers(spark, base_dir).of_day(day).province_stats, day)


def visitors_by_type(spark: SparkSession, base_dir: str, day: str = DAY) -> DataFrame:
    return reports.visitors_by_type(Layers(spark, base_dir).of_day(day).visitor_stats, day)


def visitor_ratios(spark: SparkSession, base_dir: str, day: str = DAY) -> DataFrame:
    return reports.visitor_ratios(Layers(spark, base_dir).of_day(day).visitor_stats, day)


def new_vs_returning(spark: SparkSession, base_dir: str, day: str = DAY) -> DataFrame:
    return reports.new_vs_returning(Layers(spark, base_dir).of_day(day).visitor_stats, day)


def hourly_traffic(spark: SparkSession, base_dir: str, day: str = DAY) -> DataFrame:
    return reports.hourly_traffic(Layers(spark, base_dir).of_day(day).visitor_stats, day)


def hourly_traffic_filled(spark: SparkSession, base_dir: str, day: str = DAY) -> DataFrame:
    return reports.hourly_traffic_filled(Layers(spark, base_dir).of_day(day).visitor_stats, day)


def total_pv(spark: SparkSession, base_dir: str, day: str = DAY) -> DataFrame:
    return reports.total_pv(Layers(spark, base_dir).of_day(day).visitor_stats, day)


def total_uv(spark: SparkSession, base_dir: str, day: str = DAY) -> DataFrame:
    return reports.total_uv(Layers(spark, base_dir).of_day(day).visitor_stats, day)


def brand_sales_from_raw(spark: SparkSession, base_dir: str, day: str = DAY, n: int = 20) -> DataFrame:
    """Brand ranking of a day straight from the change feed and the current dimensions."""
    L = Layers(spark, base_dir)
    L.share("routed")
    d = F.lit(day).cast("date")
    wide = L.order_wide.where((utc_day(F.col("create_time")) == d) & F.col("sku_id").isNotNull())
    sku = dimensions.typed_sku(L.lookup_snapshot).select(F.col("id").alias("sku_id"), "tm_id")
    tm = dimensions.typed_named(L.lookup_snapshot, "dim_base_trademark", "tm_name", "tm_name") \
        .withColumnRenamed("id", "tm_id")
    sold = wide.groupBy("sku_id").agg(F.sum("split_total_amount").alias("order_amount"))  # few rows, no hot SKU
    rows = sold.join(sku, "sku_id", "left").join(tm, "tm_id", "left")
    agg = rows.groupBy("tm_id", "tm_name").agg(F.sum("order_amount").cast(reports.REPORT_SUM).alias("order_amount"))
    agg = agg.where(F.col("order_amount") > 0)
    out = reports._ranked(agg, [F.col("order_amount").desc(), F.col("tm_id").asc_nulls_last()], n)
    return out.select("rank", "tm_id", "tm_name", "order_amount")


# -- orders and visits as a whole ------------------------------------------------
def order_freight_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order lines with their share of the order's freight, adding up to what the customer paid."""
    L = Layers(spark, base_dir)
    return sales.split_freight(L.orders, L.order_lines)


def order_settlement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders against payments: settled, unpaid, late, a wrong amount, or a payment without an order."""
    L = Layers(spark, base_dir)
    return sales.settle_orders(L.orders, L.payments)


def bought_together(spark: SparkSession, base_dir: str) -> DataFrame:
    """SKU pairs bought in the same order and their lift, the base of product recommendations."""
    L = Layers(spark, base_dir)
    L.share("routed")
    return sales.bought_together(L.order_lines)


def late_change_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid changes behind the newest change time of their source table, to size a stream's allowance."""
    valid = Layers(spark, base_dir).parsed_changes.where("reason is null and ts is not null")
    late = visits.late_rows(valid, 0, key_col="op", within=("table",))
    return late.select("seq", F.col("table").alias("source_table"), "op", "ts", F.col("behind_ms").alias("behind_s"))


def device_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """Of the devices first seen on a day, how many come back after one, two or more days."""
    return journeys.device_retention(Layers(spark, base_dir).parsed_logs.where("reason is null"))


def visit_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Visits with their start, length, dwell time, first and last page, SKUs seen and payment."""
    L = Layers(spark, base_dir)
    L.share("logs")
    return journeys.visit_summary(L.page_logs)


def purchase_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per day and channel, how many visits go on from a product page to the cart, to checkout and to payment."""
    L = Layers(spark, base_dir)
    L.share("logs")
    return journeys.purchase_funnel(L.page_logs)


def search_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per search keyword, how often a search leads to a product page or the cart, and how often the visit ends there."""
    L = Layers(spark, base_dir)
    L.share("logs")
    return journeys.search_outcomes(L.page_logs)


def visit_payment_odds(spark: SparkSession, base_dir: str) -> DataFrame:
    """The odds that a visit reaches payment, judged after its third page by what earlier visits did."""
    return offers.payment_odds(Layers(spark, base_dir).page_logs)


# -- customers -------------------------------------------------------------------
def order_attribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders with the channels of the buyer's first and last app visit before them."""
    L = Layers(spark, base_dir)
    L.share("logs")
    return customers.attribute_orders(L.orders, L.session_entries)


def cart_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    """What became of every item put into a cart: bought, removed or left behind."""
    L = Layers(spark, base_dir)
    L.share("routed")
    return customers.cart_outcomes(L.parsed_changes.where("reason is null"), L.orders, L.order_lines)


def customer_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers with their first order, orders, amount and grades for recency, frequency and value."""
    return customers.customer_segments(Layers(spark, base_dir).orders)


# -- checks --------------------------------------------------------------------
def amount_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per day, order amounts of the order-wide, product and province layers side by side."""
    L = Layers(spark, base_dir)
    L.share("logs", "routed")
    money = F.lit(0).cast(reports.REPORT_SUM)
    w = L.order_wide.select(utc_day(F.col("create_time")).alias("day"), "sku_id", "province_id",
                            "split_total_amount")
    wide = w.groupBy("day").agg(
        F.sum(F.when(F.col("sku_id").isNotNull(), F.col("split_total_amount"))).alias("wide_amount"),
        F.sum(F.when(F.col("province_id").isNotNull(), F.col("split_total_amount"))).alias("wide_province_amount"))
    prod = L.product_stats.groupBy(utc_day(F.col("stt")).alias("day")).agg(
        F.sum("order_amount").alias("product_amount"))
    prov = L.province_stats.groupBy(utc_day(F.col("stt")).alias("day")).agg(
        F.sum("order_amount").alias("province_amount"))
    j = wide.join(prod, "day", "left").join(prov, "day", "left")
    cols = {c: F.coalesce(F.col(c).cast(reports.REPORT_SUM), money)
            for c in ["wide_amount", "product_amount", "wide_province_amount", "province_amount"]}
    out = j.select("day", *[v.alias(k) for k, v in cols.items()])
    return out.withColumn("ok", (F.col("product_amount") == F.col("wide_amount")) &
                          (F.col("province_amount") == F.col("wide_province_amount")))


def visitor_invariant_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per day: uv <= sv <= pv, uj <= sv, and starts + pages = clean logs."""
    L = Layers(spark, base_dir)
    L.share("logs")
    zero, one = F.lit(0).cast("long"), F.lit(1).cast("long")
    day = utc_day_of_ms(F.col("ts")).alias("day")

    def part(df, **vals):
        names = ["uv", "sv", "pv", "uj", "starts", "clean"]
        return df.select(day, *[(vals.get(n, zero)).alias(n) for n in names])

    rows = (part(L.unique_visits, uv=one)
            .unionByName(part(L.session_entries, sv=one))
            .unionByName(part(L.page_logs, pv=one))
            .unionByName(part(L.bounces, uj=one))
            .unionByName(part(L.start_logs, starts=one))
            .unionByName(part(L.clean_logs, clean=one)))
    agg = rows.groupBy("day").agg(*[F.sum(c).cast("long").alias(c)
                                    for c in ["uv", "sv", "pv", "uj", "starts", "clean"]])
    ok = ((F.col("uv") <= F.col("sv")) & (F.col("sv") <= F.col("pv")) & (F.col("uj") <= F.col("sv")) &
          (F.col("starts") + F.col("pv") == F.col("clean")))
    return agg.where(F.col("clean") > 0).withColumn("ok", ok)
