"""Order books: freight per line, settlement of orders by payments, SKUs bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemart.operators.facts import MONEY


def latest_by_id(rows: DataFrame) -> DataFrame:
    """Of rows that share an ``id`` the one with the greatest ``seq``; rows without an id are left out."""
    return (rows.where(F.col("id").isNotNull()).groupBy("id")
            .agg(F.max_by(F.struct(*rows.columns), "seq").alias("r")).select("r.*"))


def split_freight(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Each order line with its share of the order's freight, by price times number, rounded down to the cent.

    The line with the greatest id gets what remains, so the shares add up to the freight.  Lines without an order keep
    a null share.  The window holds the lines of one order.
    """
    cents = F.coalesce((F.col("order_price") * F.col("sku_num") * 100).try_cast("decimal(20,0)"),
                       F.lit(0).cast("decimal(20,0)"))
    freight = latest_by_id(orders).select(F.col("id").alias("order_id"),
                                          (F.col("feight_fee") * 100).cast("decimal(16,0)").alias("_fee"))
    rows = (latest_by_id(lines).select(F.col("id").alias("detail_id"), "order_id", "sku_id", "split_total_amount",
                                       cents.alias("_w")))
    known = rows.join(freight, "order_id")
    order = Window.partitionBy("order_id")
    shared = (known.withColumn("_all", F.sum("_w").over(order)).withColumn("_last", F.max("detail_id").over(order))
              .withColumn("_part", F.when(F.col("_all") == 0, F.lit(0)).otherwise(F.expr("_fee * _w div nullif(_all, 0)"))))
    others = F.sum(F.when(F.col("detail_id") != F.col("_last"), F.col("_part")).otherwise(0)).over(order)
    share = F.when(F.col("detail_id") == F.col("_last"), F.col("_fee") - others).otherwise(F.col("_part"))
    found = shared.select("detail_id", "order_id", "sku_id", "split_total_amount", (share / 100).cast(MONEY).alias("_share"))
    lost = rows.join(freight, "order_id", "left_anti").select(
        "detail_id", "order_id", "sku_id", "split_total_amount", F.lit(None).cast(MONEY).alias("_share"))
    return found.unionByName(lost).select(
        "detail_id", "order_id", "sku_id", "split_total_amount", F.col("_share").alias("split_feight_fee"),
        (F.col("split_total_amount") + F.col("_share")).cast("decimal(17,2)").alias("line_amount"))


def settle_orders(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Each order with what was paid for it, and payments without an order; ``state`` names the first problem."""
    due = latest_by_id(orders).select(F.col("id").alias("order_id"), F.col("total_amount").alias("order_amount"),
                                      "expire_time", F.lit(True).alias("_known"))
    paid = (latest_by_id(payments).where(F.col("order_id").isNotNull()).groupBy("order_id")
            .agg(F.sum(F.coalesce("total_amount", F.lit(0).cast(MONEY))).alias("paid_amount"),
                 F.count("*").alias("payments"), F.min("payment_time").alias("first_paid")))
    right = F.coalesce(F.col("paid_amount") == F.col("order_amount"), F.lit(False))
    state = (F.when(F.col("_known").isNull(), "no_order").when(F.col("payments").isNull(), "unpaid")
             .when(~right, "wrong_amount").when(F.col("first_paid") > F.col("expire_time"), "late").otherwise("settled"))
    return due.join(paid, "order_id", "full").select(
        "order_id", "order_amount", F.coalesce("paid_amount", F.lit(0)).cast("decimal(26,2)").alias("paid_amount"),
        F.coalesce("payments", F.lit(0)).cast("long").alias("payments"), "first_paid", state.alias("state"))


def bought_together(lines: DataFrame) -> DataFrame:
    """Pairs of SKUs that share an order, and ``lift``: how much more often they do than by chance.

    A SKU counts once per order.  Pairs arise inside one order only, so their number follows the length of orders.
    """
    items = lines.where(F.col("order_id").isNotNull() & F.col("sku_id").isNotNull()).select("order_id", "sku_id").distinct()
    total = items.select("order_id").distinct().agg(F.count("*").alias("n")).scalar()
    sold = items.groupBy("sku_id").agg(F.count("*").alias("orders"))
    a, b = (items.select("order_id", F.col("sku_id").alias(name)) for name in ("sku_a", "sku_b"))
    both = (a.join(b, "order_id").where("sku_a < sku_b").groupBy("sku_a", "sku_b")
            .agg(F.count("*").alias("orders_both")))
    for side in ("a", "b"):
        both = both.join(sold.select(F.col("sku_id").alias(f"sku_{side}"), F.col("orders").alias(f"orders_{side}")),
                         f"sku_{side}")
    lift = F.col("orders_both").cast("double") * total / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return both.select("sku_a", "sku_b", "orders_both", "orders_a", "orders_b", lift.alias("lift"))
