"""Wide order facts: order lines with their header, payments with their lines.

``order_wide`` is an interval join on the order id: in batch a sort-merge (or
broadcast) equi-join with a time-range condition, in a stream a stream-stream
join whose state is freed by the two watermarks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemart.operators.logs import arrival

JOIN_BOUND_SECONDS = 5
WAIT = "1 day"  # how long a stream keeps a header or line for its partner
PAYMENT_WAIT = "60 days"  # how long a stream keeps a payment or an order for the other

LINE_FIELDS = ["sku_id", "sku_name", "order_price", "sku_num", "split_total_amount", "split_activity_amount",
               "split_coupon_amount"]
HEADER_FIELDS = ["user_id", "province_id", "order_status", "total_amount", "activity_reduce_amount",
                 "coupon_reduce_amount", "original_total_amount", "feight_fee", "create_time", "operate_time",
                 "expire_time", "create_date", "create_hour"]
ORDER_WIDE_COLUMNS = ["order_seq", "line_seq", "detail_id", "order_id", *LINE_FIELDS, *HEADER_FIELDS]
PAYMENT_FIELDS = ["id", "order_id", "user_id", "total_amount", "subject", "payment_type", "payment_time"]
PAYMENT_WIDE_FROM_ORDER = ["detail_id", "sku_id", "sku_name", "order_price", "sku_num", "split_total_amount",
                           "province_id", "order_status", "original_total_amount", "feight_fee", "create_time",
                           "operate_time", "expire_time", "create_date", "create_hour"]
STORE_COLUMNS = ["detail_id", "order_seq", "line_seq", "order_id", "sku_id", "sku_num", "split_total_amount",
                 "province_id", "user_id", "create_time", "create_date"]


def _near(one: DataFrame, other: DataFrame, wait: str) -> tuple:
    """For streams: a condition that both rows arrive within ``wait``, so that they need not be kept for good, and the later time."""
    if not (arrival(one) and arrival(other)):
        return F.lit(True), []
    span = F.expr(f"INTERVAL {wait}")
    near = (one["recv_time"] >= other["recv_time"] - span) & (one["recv_time"] <= other["recv_time"] + span)
    return near, [F.greatest(one["recv_time"], other["recv_time"]).alias("recv_time")]


def order_wide(orders: DataFrame, lines: DataFrame, bound_seconds: int = JOIN_BOUND_SECONDS) -> DataFrame:
    """Each line joined to its header when their times are within ``bound_seconds`` (ends included).

    One row per matching (header change, line change) pair, carrying the
    header's time.
    """
    h = orders.select(F.col("seq").alias("order_seq"), F.col("id").alias("order_id"),
                      *[F.col(c) for c in HEADER_FIELDS], *arrival(orders))
    ln = lines.select(F.col("seq").alias("line_seq"), F.col("id").alias("detail_id"),
                      F.col("order_id").alias("l_order_id"), F.col("create_time").alias("l_time"),
                      *[F.col(c) for c in LINE_FIELDS], *arrival(lines))
    bound = F.expr(f"INTERVAL {int(bound_seconds)} SECONDS")
    cond = ((h["order_id"] == ln["l_order_id"])
            & (ln["l_time"] >= h["create_time"] - bound)
            & (ln["l_time"] <= h["create_time"] + bound))
    near, time = _near(h, ln, WAIT)
    return h.join(ln, cond & near, "inner").select(*ORDER_WIDE_COLUMNS, *time)


def payment_wide(payments: DataFrame, wide: DataFrame) -> DataFrame:
    """Each payment joined to every order-wide row of its order, whatever their event times."""
    p = payments.select(F.col("seq").alias("payment_seq"), *PAYMENT_FIELDS, *arrival(payments))
    w = wide.select("order_seq", "line_seq", F.col("order_id").alias("_w_order"), *PAYMENT_WIDE_FROM_ORDER, *arrival(wide))
    near, time = _near(p, w, PAYMENT_WAIT)
    joined = p.join(w, (p["order_id"] == w["_w_order"]) & near, "inner")
    return joined.select("payment_seq", "order_seq", "line_seq", *PAYMENT_FIELDS, *PAYMENT_WIDE_FROM_ORDER, *time)


def unmatched_payments(payments: DataFrame, wide: DataFrame) -> DataFrame:
    """Payments whose order has no order-wide row (a null order id never matches)."""
    known = wide.select(F.col("order_id").alias("_o")).where(F.col("_o").isNotNull())
    return payments.join(known, payments["order_id"] == known["_o"], "left_anti")


def latest_per_line(wide: DataFrame) -> DataFrame:
    """One order-wide row per ``detail_id``: the greatest ``(line_seq, order_seq)``."""
    rest = [c for c in STORE_COLUMNS if c not in ("detail_id", "line_seq", "order_seq")]
    top = F.max(F.struct("line_seq", "order_seq", *rest)).alias("t")
    return (wide.where(F.col("detail_id").isNotNull()).groupBy("detail_id").agg(top)
            .select("detail_id", "t.order_seq", "t.line_seq", *[f"t.{c}" for c in rest]))


PROMOTION_FIELDS = ["sku_id", "sku_num", "split_total_amount", "split_activity_amount", "split_coupon_amount",
                    "province_id", "create_time", "activity_id", "activity_rule_id", "coupon_id"]


def attach_promotions(wide: DataFrame, activities: DataFrame, coupons: DataFrame) -> DataFrame:
    """One record per order line merging order-wide, activity and coupon rows.

    Per field, the first non-null value in seq order (``line_seq`` for
    order-wide rows) wins.  A union and one grouped aggregate: it acts as a
    full outer join without ever materialising row pairs.
    """
    w = wide.select("order_id", "detail_id", F.struct("line_seq", "order_seq").alias("_o"),
                    *[c for c in PROMOTION_FIELDS if c in wide.columns])
    a = activities.select("order_id", F.col("order_detail_id").alias("detail_id"),
                          F.struct(F.col("seq").alias("line_seq"), F.lit(0).cast("long").alias("order_seq"))
                          .alias("_o"), "sku_id", "create_time", "activity_id", "activity_rule_id")
    c = coupons.select("order_id", F.col("order_detail_id").alias("detail_id"),
                       F.struct(F.col("seq").alias("line_seq"), F.lit(0).cast("long").alias("order_seq"))
                       .alias("_o"), "sku_id", "create_time", "coupon_id")
    # Time and SKU of the order-wide row describe the line; promotion rows only fill gaps.
    a = a.drop("create_time")
    c = c.drop("create_time")
    rows = w.unionByName(a, allowMissingColumns=True).unionByName(c, allowMissingColumns=True)
    rows = rows.where(F.col("order_id").isNotNull() & F.col("detail_id").isNotNull())
    aggs = [F.min_by(F.col(f), F.when(F.col(f).isNotNull(), F.col("_o"))).alias(f) for f in PROMOTION_FIELDS]
    return rows.groupBy("order_id", "detail_id").agg(*aggs).select("order_id", "detail_id", *PROMOTION_FIELDS)
