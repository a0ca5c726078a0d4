"""Distinct orders and buyers over the last days, answered from small daily summaries.

Counts of different orders cannot be added up over days, as an order or buyer may appear on several.  So a day's summary
says for each product family how many it saw that were last seen one, two, ... days before, or not within the longest
span.  Within a span each is then counted on its first day only, and those counts add up.  A day's summary depends on
earlier days alone, and is written once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SPANS = (1, 3, 7)  # days
KINDS = {"orders": "order_id", "buyers": "user_id"}


def daily_members(wide: DataFrame, skus: DataFrame, longest: int = max(SPANS)) -> DataFrame:
    """``day, spu_id, gap`` and how many ``orders`` and ``buyers`` of the day were last seen ``gap`` days before.

    ``gap`` is at most ``longest``, which also stands for never.  SKUs without a family form one of their own (null).
    """
    families = skus.select(F.col("id").alias("sku_id"), "spu_id")
    rows = wide.where("sku_id is not null").select("sku_id", F.col("create_date").alias("day"), *KINDS.values()).join(families, "sku_id", "left")
    member = F.explode(F.array(*[F.struct(F.lit(kind).alias("kind"), F.col(column).alias("member")) for kind, column in KINDS.items()]))
    seen = rows.select("day", "spu_id", member.alias("m")).select("day", "spu_id", "m.*").where("member is not null").distinct()
    before = F.lag("day").over(Window.partitionBy("spu_id", "kind", "member").orderBy("day"))
    gap = F.least(F.coalesce(F.date_diff("day", before), F.lit(longest)), F.lit(longest))
    counts = [F.count(F.when(F.col("kind") == kind, 1)).alias(kind) for kind in KINDS]
    return seen.withColumn("gap", gap).groupBy("day", "spu_id", "gap").agg(*counts)


def over_spans(summary: DataFrame, spans: Sequence[int] = SPANS) -> DataFrame:
    """Different orders and buyers of each family in the ``spans`` that end on each day, up to the last day stored.

    A member counts on a day of the span if it was last seen before the span began.
    """
    last = summary.agg(F.max("day").alias("last"))  # one row
    ends = F.explode(F.array(*[F.struct(F.lit(span).alias("span_days"), F.lit(later).alias("later"))
                               for span in spans for later in range(span)]))
    counted = (summary.withColumn("e", ends).select("*", "e.*").where("gap > span_days - 1 - later")
               .withColumn("day", F.date_add("day", F.col("later"))).join(F.broadcast(last), F.col("day") <= F.col("last")))
    return counted.groupBy("day", "span_days", "spu_id").agg(*[F.sum(kind).alias(kind) for kind in KINDS]).where("orders > 0")
