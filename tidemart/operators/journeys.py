"""What devices do over time: whole visits, and how many devices come back."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemart.functions.timecols import utc_day_of_ms
from tidemart.operators.keywords import phrase_tokens
from tidemart.operators.logs import starts_visit

SLICE_MS = 60_000
FUNNEL = {"viewed": "good_detail", "carted": "cart", "checked_out": "trade", "paid": "payment"}  # steps and their pages


def device_retention(clean: DataFrame) -> DataFrame:
    """Of the devices first seen on a day, how many are active each number of days later.

    A device has one row per active day before the window sees it, however many lines it sends.
    """
    days = clean.select("mid", utc_day_of_ms(F.col("ts")).alias("day")).distinct()
    seen = days.withColumn("first_day", F.min("day").over(Window.partitionBy("mid")))
    active = seen.groupBy("first_day", F.datediff("day", "first_day").alias("days_after")).agg(F.count("*").alias("active"))
    devices = F.max(F.when(F.col("days_after") == 0, F.col("active"))).over(Window.partitionBy("first_day"))
    return (active.withColumn("devices", devices)
            .select("first_day", "days_after", "devices", "active", (F.col("active") / F.col("devices")).alias("rate")))


def with_visits(pages: DataFrame) -> DataFrame:
    """Page logs with ``visit_seq``, the ``seq`` of the first page of their visit.

    A visit starts at a page without a previous page and lasts until the device's next such page; pages before a
    device's first start are a visit too.
    """
    return with_newest(pages, starts_visit(), "visit_seq")


def with_newest(pages: DataFrame, begins: Column, name: str) -> DataFrame:
    """Page logs with ``name``, the ``seq`` of their device's newest page up to them for which ``begins`` holds.

    Pages before the device's first such page get that of its very first page.  Devices are cut into slices of a minute,
    so that a busy one is spread over many tasks; what a slice must know of earlier ones comes from one row per slice.
    """
    rows = pages.withColumn("_slice", F.floor(F.col("ts") / F.lit(SLICE_MS))).withColumn("_start", F.when(begins, F.col("seq")))
    upto = Window.partitionBy("mid", "_slice").orderBy("ts", "seq").rowsBetween(Window.unboundedPreceding, 0)
    slices = rows.groupBy("mid", "_slice").agg(
        F.max(F.when(begins, F.struct("ts", "seq"))).alias("_newest"), F.min(F.struct("ts", "seq")).alias("_first"))
    device = Window.partitionBy("mid").orderBy("_slice")
    earlier = device.rowsBetween(Window.unboundedPreceding, -1)
    carried = slices.select("mid", "_slice", F.coalesce(
        F.last("_newest", ignorenulls=True).over(earlier),
        F.first("_first").over(device.rowsBetween(Window.unboundedPreceding, 0)))["seq"].alias("_carried"))
    return (rows.withColumn("_own", F.last("_start", ignorenulls=True).over(upto)).join(carried, ["mid", "_slice"])
            .withColumn(name, F.coalesce("_own", "_carried")).drop("_slice", "_start", "_own", "_carried"))


def visit_summary(pages: DataFrame) -> DataFrame:
    """One row per visit: its first and last page, length, dwell time, SKUs seen and whether payment was reached.

    Pages are summed per visit and SKU first, so distinct SKUs become a plain count.
    """
    first = F.struct("ts", "seq", "ch", "vc", "ar", "page_id", "event_time", "last_page_id")
    per_sku = with_visits(pages).groupBy(
        "visit_seq", "mid", F.when(F.col("page_id") == "good_detail", F.col("item")).alias("_sku")).agg(
        F.min(first).alias("_first"), F.max(F.struct("ts", "seq", "page_id")).alias("_last"), F.count("*").alias("_n"),
        F.sum(F.coalesce("during_time", F.lit(0))).alias("_dwell"),
        F.max(F.coalesce(F.col("page_id") == "payment", F.lit(False))).alias("_paid"))
    visits = per_sku.groupBy("visit_seq", "mid").agg(
        F.min("_first").alias("f"), F.max("_last").alias("l"), F.sum("_n").alias("pages"), F.sum("_dwell").alias("dwell_ms"),
        F.count("_sku").alias("skus"), F.max("_paid").alias("reached_payment"))
    return visits.select(
        "visit_seq", "mid", "f.ch", "f.vc", "f.ar", (F.coalesce("f.last_page_id", F.lit("")) == "").alias("has_entry"),
        F.col("f.event_time").alias("start_time"), "pages", "dwell_ms", F.col("f.page_id").alias("first_page"),
        F.col("l.page_id").alias("last_page"), "skus", "reached_payment")


def purchase_funnel(pages: DataFrame) -> DataFrame:
    """Per day and channel of the visits' first pages, how many visits reach each step of ``FUNNEL`` in this order.

    A step is reached by its first page after the page that reached the step before; other pages may come between.
    Each step keeps one row per visit and reads the pages of its own kind only, however long a visit is.
    """
    rows = with_visits(pages).select("visit_seq", "page_id", "ch", F.struct("ts", "seq").alias("at"))
    found = rows.groupBy("visit_seq").agg(F.min(F.struct("at", "ch")).alias("first"))
    reached = None
    for step, page in FUNNEL.items():
        own = rows.where(F.col("page_id") == page).select("visit_seq", "at")
        if reached is not None:
            own = own.join(reached, "visit_seq").where(F.col("at") > F.col("before"))
        reached = own.groupBy("visit_seq").agg(F.min("at").alias("before"))
        found = found.join(reached.select("visit_seq", F.lit(1).alias(step)), "visit_seq", "left")
    per_day = found.groupBy(utc_day_of_ms(F.col("first.at.ts")).alias("day"), F.col("first.ch").alias("ch"))
    return (per_day.agg(F.count("*").alias("visits"), *[F.count(step).alias(step) for step in FUNNEL])
            .withColumn("paid_rate", F.col("paid") / F.col("visits")))


def search_outcomes(pages: DataFrame) -> DataFrame:
    """Per search keyword, how many searches lead on to a product page or the cart, and how many end the visit.

    What follows a search are the visit's pages up to its next result list.  A keyword counts once for each search.
    """
    begins = starts_visit() | (F.col("page_id") == "good_list")
    after = with_newest(pages, begins, "search").groupBy("search").agg(
        *[F.max(F.when(F.col("page_id") == page, 1)).alias(name) for name, page in (("_viewed", "good_detail"), ("_carted", "cart"))])
    last = with_visits(pages).groupBy("visit_seq").agg(F.max(F.struct("ts", "seq"))["seq"].alias("search"))
    searches = phrase_tokens(pages).select(F.col("seq").alias("search"), "keyword").distinct()
    found = searches.join(after, "search").join(last.select("search", F.lit(1).alias("_ended")), "search", "left")
    return (found.groupBy("keyword").agg(F.count("*").alias("searches"), F.count("_viewed").alias("viewed"),
                                         F.count("_carted").alias("carted"), F.count("_ended").alias("ended"))
            .withColumn("viewed_rate", F.col("viewed") / F.col("searches")))
