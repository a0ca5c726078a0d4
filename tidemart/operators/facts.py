"""Typed fact streams cut from the routed change feed.

A fact stream is the routed rows of one sink table with the payload cast to
the declared types.  Text that does not cast, and keys the payload lacks,
give null (``try_cast``), so a bad value never fails the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemart.functions.timecols import parse_utc_time, two_digit, utc_day, utc_hour
from tidemart.operators.logs import arrival

MONEY = "decimal(16,2)"

# Declared columns of each fact stream, in output order: (name, type).
FACT_SCHEMAS = {
    "dwd_order_info": [
        ("id", "bigint"), ("user_id", "bigint"), ("province_id", "bigint"), ("order_status", "string"),
        ("total_amount", MONEY), ("activity_reduce_amount", MONEY), ("coupon_reduce_amount", MONEY),
        ("original_total_amount", MONEY), ("feight_fee", MONEY), ("create_time", "timestamp"),
        ("operate_time", "timestamp"), ("expire_time", "timestamp")],
    "dwd_order_detail": [
        ("id", "bigint"), ("order_id", "bigint"), ("sku_id", "bigint"), ("sku_name", "string"),
        ("order_price", MONEY), ("sku_num", "bigint"), ("split_total_amount", MONEY),
        ("split_activity_amount", MONEY), ("split_coupon_amount", MONEY), ("create_time", "timestamp")],
    "dwd_payment_info": [
        ("id", "bigint"), ("order_id", "bigint"), ("user_id", "bigint"), ("total_amount", MONEY),
        ("subject", "string"), ("payment_type", "string"), ("payment_time", "timestamp")],
    "dwd_cart_info": [
        ("id", "bigint"), ("user_id", "bigint"), ("sku_id", "bigint"), ("sku_num", "bigint"),
        ("create_time", "timestamp")],
    "dwd_order_refund_info": [
        ("id", "bigint"), ("user_id", "bigint"), ("order_id", "bigint"), ("sku_id", "bigint"),
        ("refund_type", "string"), ("refund_num", "bigint"), ("refund_amount", MONEY),
        ("refund_reason_type", "string"), ("create_time", "timestamp")],
    "dwd_comment_info": [
        ("id", "bigint"), ("user_id", "bigint"), ("sku_id", "bigint"), ("spu_id", "bigint"),
        ("order_id", "bigint"), ("appraise", "string"), ("create_time", "timestamp")],
    "dwd_order_detail_activity": [
        ("id", "bigint"), ("order_id", "bigint"), ("order_detail_id", "bigint"), ("activity_id", "bigint"),
        ("activity_rule_id", "bigint"), ("sku_id", "bigint"), ("create_time", "timestamp")],
    "dwd_order_detail_coupon": [
        ("id", "bigint"), ("order_id", "bigint"), ("order_detail_id", "bigint"), ("coupon_id", "bigint"),
        ("coupon_use_id", "bigint"), ("sku_id", "bigint"), ("create_time", "timestamp")],
}


def cast_field(data, name: str, dtype: str):
    """One payload field as ``dtype``; failed casts and missing keys give null."""
    text = F.element_at(data, F.lit(name))
    if dtype == "string":
        return text.alias(name)
    if dtype == "timestamp":
        return parse_utc_time(text).alias(name)
    return text.try_cast(dtype).alias(name)


def typed_facts(routed: DataFrame, sink_table: str) -> DataFrame:
    """The fact rows of ``sink_table`` with typed columns and the change ``seq``."""
    rows = routed.where((F.col("kind") == "fact") & (F.col("sink_table") == sink_table))
    fields = [cast_field(F.col("data"), n, t) for n, t in FACT_SCHEMAS[sink_table]]
    return rows.select("seq", *fields, *arrival(routed))


def typed_orders(routed: DataFrame) -> DataFrame:
    """Order headers with the UTC date and two-digit hour of creation."""
    t = typed_facts(routed, "dwd_order_info")
    return (t.withColumn("create_date", utc_day(F.col("create_time")))
            .withColumn("create_hour", two_digit(utc_hour(F.col("create_time")))))


def typed_order_lines(routed: DataFrame) -> DataFrame:
    return typed_facts(routed, "dwd_order_detail")


def typed_payments(routed: DataFrame) -> DataFrame:
    return typed_facts(routed, "dwd_payment_info")


def typed_carts(routed: DataFrame) -> DataFrame:
    return typed_facts(routed, "dwd_cart_info")


def typed_refunds(routed: DataFrame) -> DataFrame:
    return typed_facts(routed, "dwd_order_refund_info")


def typed_comments(routed: DataFrame) -> DataFrame:
    return typed_facts(routed, "dwd_comment_info")


def typed_line_activities(routed: DataFrame) -> DataFrame:
    return typed_facts(routed, "dwd_order_detail_activity")


def typed_line_coupons(routed: DataFrame) -> DataFrame:
    return typed_facts(routed, "dwd_order_detail_coupon")
