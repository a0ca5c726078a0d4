"""What customers do across visits and orders: who brought them, what became of their carts, how much they buy."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemart.operators.facts import MONEY, cast_field
from tidemart.operators.nearest import last_at
from tidemart.operators.sales import latest_by_id
from tidemart.session import shared_dir

GRADES = 5


def attribute_orders(orders: DataFrame, entries: DataFrame) -> DataFrame:
    """Each order with the channels of its buyer's first and last visit start before it, on any device.

    Orders without a user, a time or such a visit start keep nulls.  Visit starts of a user at the same time count as the
    one with the least ``seq``.
    """
    asked = latest_by_id(orders).select(F.col("id").alias("order_id"), "user_id", "create_time", "total_amount",
                                        F.col("user_id").cast("string").alias("uid"), F.unix_micros("create_time").alias("at"))
    start = F.struct("ch", "seq", "event_time")
    starts = (entries.where("uid is not null").groupBy("uid", F.unix_micros("event_time").alias("at"))
              .agg(F.min_by(start, "seq").alias("visit")))
    first = starts.groupBy("uid").agg(F.min_by("visit", "at").alias("first"))
    found = last_at(asked, starts, ["uid"], "at", "visit")
    brought = found.where("visit is not null").join(first, "uid")
    alone = found.where("visit is null").withColumn("first", F.col("visit"))
    return brought.unionByName(alone).select(
        "order_id", "user_id", "create_time", "total_amount", F.col("first.ch").alias("first_ch"), F.col("visit.ch").alias("last_ch"),
        F.col("visit.seq").alias("entry_seq"), F.col("visit.event_time").alias("entry_time"))


def cart_outcomes(changes: DataFrame, orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Every item put into a cart, as its last change left it: bought, removed or left behind.

    ``changes`` are valid change records.  An item is bought if its user ordered the SKU between adding and removing it;
    the first such order is named.  As the first order after the adding is the only one to check, no item is compared with more.
    """
    carts = (changes.where((F.col("table") == "cart_info") & F.col("ts").isNotNull())
             .withColumn("cart_id", cast_field(F.col("data"), "id", "bigint")).where("cart_id is not null")
             .groupBy("cart_id").agg(F.max_by(F.struct("data", "op", "ts"), F.struct("ts", "seq")).alias("c")))
    data = F.col("c.data")
    items = carts.select(
        "cart_id", cast_field(data, "user_id", "bigint"), cast_field(data, "sku_id", "bigint"), cast_field(data, "sku_num", "bigint"),
        cast_field(data, "cart_price", MONEY), cast_field(data, "create_time", "timestamp").alias("added_time"),
        F.when(F.col("c.op") == "delete", F.timestamp_seconds("c.ts")).alias("removed_time"))
    bought = (orders.where("id is not null").select(F.col("id").alias("order_id"), "user_id", "create_time")
              .join(lines.select("order_id", "sku_id"), "order_id")
              .groupBy("user_id", "sku_id", "create_time").agg(F.min("order_id").alias("order_id")))
    points = bought.select("user_id", "sku_id", (-F.unix_micros("create_time")).alias("at"),
                           F.struct("order_id", "create_time").alias("order"))
    found = last_at(items.withColumn("at", -F.unix_micros("added_time")), points, ["user_id", "sku_id"], "at", "order")
    in_time = F.col("removed_time").isNull() | (F.col("order.create_time") <= F.col("removed_time"))
    state = (F.when(F.col("order_id").isNotNull(), "bought").when(F.col("removed_time").isNotNull(), "removed").otherwise("left"))
    return found.select(*items.columns, F.when(in_time, F.col("order.order_id")).alias("order_id")).withColumn("state", state)


def grade_limits(rows: DataFrame, value: str, grades: int = GRADES, bins: int = 200) -> list:
    """The values that a row must exceed for each grade after the first, so that each grade holds an equal share of rows.

    A row's grade is one more than the whole part of ``grades`` times the share of rows with a smaller value.  Rows are
    counted per value, and values in ``bins`` of about equal size that are added up side by side, so nothing is sorted in one task.
    """
    cuts = rows.agg(F.percentile_approx(F.col(value).cast("double"), [i / bins for i in range(1, bins)])).first()[0] or []
    edges = F.array(*[F.lit(c) for c in sorted(set(cuts))]).cast("array<double>")
    counts = (rows.where(F.col(value).isNotNull()).groupBy(F.col(value).alias("v")).agg(F.count("*").alias("n"))
              .withColumn("bin", F.size(F.filter(edges, lambda c: c < F.col("v").cast("double")))))
    sizes = {r["bin"]: r["n"] for r in counts.groupBy("bin").agg(F.sum("n").alias("n")).collect()}  # at most ``bins`` rows
    before = {b: sum(n for other, n in sizes.items() if other < b) for b in sizes}
    if not sizes:
        return []
    offset = F.element_at(F.create_map(*[F.lit(x) for pair in before.items() for x in pair]), F.col("bin"))
    within = Window.partitionBy("bin").orderBy("v").rowsBetween(Window.unboundedPreceding, -1)
    smaller = offset + F.coalesce(F.sum("n").over(within), F.lit(0))
    total = sum(sizes.values())
    limits = [F.max(F.when(F.col("smaller") * grades < k * total, F.col("v"))) for k in range(1, grades)]
    return list(counts.select("v", smaller.alias("smaller")).agg(*limits).first())


def _grade(value: str, limits: list) -> Column:
    return sum((F.when(F.col(value) > F.lit(x), 1).otherwise(0) for x in limits), F.lit(1)).cast("int")


def customer_segments(orders: DataFrame) -> DataFrame:
    """Customers with their first order, number and value of orders, and grades from 1 to 5 for recency, frequency and value.

    ``orders`` is read several times.  Equal values get equal grades; missing amounts add nothing.
    """
    shared_dir(orders.sparkSession)
    bought = latest_by_id(orders).where("user_id is not null and create_time is not null")
    people = bought.groupBy("user_id").agg(
        F.min(F.struct("create_time", "id"))["id"].alias("first_order_id"), F.min("create_time").alias("first_time"),
        F.max("create_time").alias("last_time"), F.count("*").alias("orders"),
        F.sum(F.coalesce("total_amount", F.lit(0).cast(MONEY))).cast("decimal(38,2)").alias("amount"),
        F.unix_micros(F.max("create_time")).alias("_last")).checkpoint()
    grades = {name: _grade(value, grade_limits(people, value))
              for name, value in {"recency": "_last", "frequency": "orders", "monetary": "amount"}.items()}
    return people.withColumns(grades).drop("_last")
