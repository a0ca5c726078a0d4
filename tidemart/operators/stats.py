"""The 10-second summary tables and their building blocks.

Each summary is written as a union of sparse measure rows followed by one
grouped aggregate, the order the jobs use to avoid retractions: no full
outer joins, and the partial aggregate of every branch runs before the
shuffle.  Dimension lookups come after aggregation, on far fewer rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemart.functions.numeric import int_div
from tidemart.functions.timecols import WINDOW_MS, tumble, window_bounds
from tidemart.operators.logs import starts_visit

VISITOR_KEYS = ["vc", "ch", "ar", "is_new"]
VISITOR_MEASURES = ["uv_ct", "pv_ct", "sv_ct", "uj_ct", "dur_sum"]
PAGE_KEYS = ["page_id", "is_new"]
PAGE_MEASURES = ["pv_ct", "dur_sum", "dur_ct"]
PRODUCT_MEASURES = ["display_ct", "click_ct", "cart_ct", "order_sku_num", "order_amount", "order_ct",
                    "payment_amount", "refund_ct", "refund_amount", "comment_ct", "good_comment_ct"]
PRODUCT_COLUMNS = ["stt", "edt", "sku_id", "sku_name", "sku_price", "spu_id", "spu_name", "tm_id", "tm_name",
                   "category3_id", "category3_name", "display_ct", "click_ct", "cart_ct", "order_sku_num",
                   "order_amount", "order_ct", "payment_amount", "refund_ct", "refund_amount", "comment_ct",
                   "good_comment_ct"]
PROVINCE_COLUMNS = ["stt", "edt", "province_id", "province_name", "area_code", "iso_code", "iso_3166_2",
                    "order_amount", "order_count"]
AMOUNT = "decimal(16,2)"
SUM_AMOUNT = "decimal(26,2)"  # a sum of 16-digit amounts


def _measure_rows(df: DataFrame, time_col: str, keys: list[str], values: dict) -> DataFrame:
    cols = [F.col(time_col).alias("_t"), *[F.col(k) for k in keys]]
    cols += [v.alias(k) for k, v in values.items()]
    return df.select(*cols)


def visitor_events(pages: DataFrame, visits: DataFrame, bounce_rows: DataFrame,
                   with_sessions: bool = True) -> DataFrame:
    """Sparse visitor measures stacked in one frame (the union before the aggregate)."""
    zero, one = F.lit(0).cast("long"), F.lit(1).cast("long")

    def part(df, uv, pv, sv, uj, dur):
        return _measure_rows(df, "event_time", VISITOR_KEYS,
                             {"uv_ct": uv, "pv_ct": pv, "sv_ct": sv, "uj_ct": uj, "dur_sum": dur})

    parts = [
        part(visits, one, zero, zero, zero, zero),
        part(pages, zero, one, F.when(starts_visit(), one).otherwise(zero) if with_sessions else zero, zero,
             F.coalesce(F.col("during_time"), zero)),
        part(bounce_rows, zero, zero, zero, one, zero),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def visitor_stats(pages: DataFrame, visits: DataFrame, bounce_rows: DataFrame,
                  size_ms: int = WINDOW_MS) -> DataFrame:
    """Visits, views, visit starts, bounces and dwell per window and visitor dimensions."""
    return visitor_totals(visitor_events(pages, visits, bounce_rows), size_ms)


def visitor_totals(events: DataFrame, size_ms: int = WINDOW_MS) -> DataFrame:
    agg = _sums(events, "_t", VISITOR_KEYS, VISITOR_MEASURES, size_ms)
    return agg.select(*window_bounds(), *VISITOR_KEYS, *VISITOR_MEASURES)


def _sums(rows: DataFrame, time_col: str, keys: list[str], measures: list[str], size_ms: int = WINDOW_MS) -> DataFrame:
    ev = rows.withColumn("win", tumble(F.col(time_col), size_ms))
    return ev.groupBy("win", *keys).agg(*[F.sum(m).alias(m) for m in measures])


def partial_sums(rows: DataFrame, time_col: str, keys: list[str], measures: list[str]) -> DataFrame:
    """``rows`` summed up by window, in their own form: with the window's start as their time.

    Summing up the partial sums of several micro-batches gives what all their rows together give, so a late row only adds
    to its window.
    """
    return _sums(rows, time_col, keys, measures).select(F.col("win.start").alias(time_col), *keys, *measures)


def visitor_stats_avg(pages: DataFrame, visits: DataFrame, bounce_rows: DataFrame,
                      size_ms: int = WINDOW_MS) -> DataFrame:
    """Visitor summary with mean dwell per view (rounded down) and no visit starts."""
    ev = visitor_events(pages, visits, bounce_rows, with_sessions=False) \
        .withColumn("win", tumble(F.col("_t"), size_ms))
    m = ["uv_ct", "pv_ct", "uj_ct", "dur_sum"]
    agg = ev.groupBy("win", *VISITOR_KEYS).agg(*[F.sum(c).alias(c) for c in m])
    avg = F.when(F.col("pv_ct") > 0, int_div(F.col("dur_sum"), F.col("pv_ct")))
    return agg.select(*window_bounds(), *VISITOR_KEYS, *m, avg.alias("dur_avg"))


def window_counts(rows: DataFrame, measure: str, size_ms: int = WINDOW_MS) -> DataFrame:
    """Row count per window and visitor dimensions, named ``measure``."""
    w = rows.withColumn("win", tumble(F.col("event_time"), size_ms))
    agg = w.groupBy("win", *VISITOR_KEYS).agg(F.count(F.lit(1)).alias(measure))
    return agg.select(*window_bounds(), *VISITOR_KEYS, measure)


def window_views(pages: DataFrame, size_ms: int = WINDOW_MS) -> DataFrame:
    """Page views, dwell sum and mean dwell per window and visitor dimensions."""
    w = pages.withColumn("win", tumble(F.col("event_time"), size_ms))
    agg = w.groupBy("win", *VISITOR_KEYS).agg(
        F.count(F.lit(1)).alias("pv_ct"), F.sum(F.coalesce(F.col("during_time"), F.lit(0))).alias("dur_sum"))
    return agg.select(*window_bounds(), *VISITOR_KEYS, "pv_ct", "dur_sum",
                      (F.col("dur_sum").cast("double") / F.col("pv_ct")).alias("dur_avg"))


def join_visitor_metrics(uv: DataFrame, pv: DataFrame, uj: DataFrame, how: str = "full") -> DataFrame:
    """Join the separate visit, view and bounce aggregates on window and dimensions.

    Keys match null-safely; keys and ``edt`` come from whichever side has
    them and missing measures are 0.  ``how`` is ``full``, ``inner`` or
    ``left`` (every group that has views).
    """
    keys = ["stt", *VISITOR_KEYS]
    a = uv.select(*[F.col(k).alias(f"a_{k}") for k in keys], F.col("edt").alias("a_edt"), "uv_ct")
    b = pv.select(*[F.col(k).alias(f"b_{k}") for k in keys], F.col("edt").alias("b_edt"), "pv_ct", "dur_sum")
    c = uj.select(*[F.col(k).alias(f"c_{k}") for k in keys], F.col("edt").alias("c_edt"), "uj_ct")
    if how == "left":
        ab = b.join(a, [b[f"b_{k}"].eqNullSafe(a[f"a_{k}"]) for k in keys], "left")
        abc = ab.join(c, [ab[f"b_{k}"].eqNullSafe(c[f"c_{k}"]) for k in keys], "left")
        key_cols = [F.col(f"b_{k}").alias(k) for k in keys]
        edt = F.col("b_edt")
    else:
        join_how = "full" if how == "full" else "inner"
        ab = a.join(b, [a[f"a_{k}"].eqNullSafe(b[f"b_{k}"]) for k in keys], join_how)
        ab = ab.select(*[F.coalesce(F.col(f"a_{k}"), F.col(f"b_{k}")).alias(f"ab_{k}") for k in keys],
                       F.coalesce("a_edt", "b_edt").alias("ab_edt"), "uv_ct", "pv_ct", "dur_sum")
        abc = ab.join(c, [ab[f"ab_{k}"].eqNullSafe(c[f"c_{k}"]) for k in keys], join_how)
        key_cols = [F.coalesce(F.col(f"ab_{k}"), F.col(f"c_{k}")).alias(k) for k in keys]
        edt = F.coalesce("ab_edt", "c_edt")
    zero = F.lit(0).cast("long")
    return abc.select(key_cols[0], edt.alias("edt"), *key_cols[1:],
                      F.coalesce("uv_ct", zero).alias("uv_ct"), F.coalesce("pv_ct", zero).alias("pv_ct"),
                      F.coalesce("uj_ct", zero).alias("uj_ct"), F.coalesce("dur_sum", zero).alias("dur_sum"))


def page_events(pages: DataFrame) -> DataFrame:
    """One row per page view with what it adds to the page summary."""
    one = F.lit(1).cast("long")
    return pages.select("event_time", "page_id", "is_new", one.alias("pv_ct"), F.col("during_time").alias("dur_sum"),
                        F.when(F.col("during_time").isNotNull(), one).otherwise(one - 1).alias("dur_ct"))


def page_stats(pages: DataFrame, size_ms: int = WINDOW_MS) -> DataFrame:
    """Views and integer mean dwell per window, page and new flag."""
    return page_totals(page_events(pages), size_ms)


def page_totals(events: DataFrame, size_ms: int = WINDOW_MS) -> DataFrame:
    agg = _sums(events, "event_time", PAGE_KEYS, PAGE_MEASURES, size_ms)
    dur = F.when(F.col("dur_ct") > 0, int_div(F.col("dur_sum"), F.col("dur_ct")))
    return agg.select(*window_bounds(), "page_id", "is_new", "pv_ct", dur.alias("dur_avg"))


def product_events(displays: DataFrame, pages: DataFrame, carts: DataFrame, wide: DataFrame,
                   pay_wide: DataFrame, refunds: DataFrame, comments: DataFrame) -> DataFrame:
    """Sparse product measures stacked in one frame, each at its own event time.

    Order rows are pre-aggregated per (window, SKU, order) so the distinct
    order count becomes a plain count after the union.
    """
    zero, one = F.lit(0).cast("long"), F.lit(1).cast("long")
    zamt = F.lit(0).cast(AMOUNT)
    base = {m: zero for m in PRODUCT_MEASURES}
    for m in ("order_amount", "payment_amount", "refund_amount"):
        base[m] = zamt
    base["order_ct"] = zero

    def part(df, t, sku, order_id=None, **vals):
        cols = {**base, **vals}
        return df.select(t.alias("_t"), sku.alias("sku_id"),
                         (order_id if order_id is not None else F.lit(None).cast("long")).alias("order_id"),
                         *[cols[m].alias(m) for m in PRODUCT_MEASURES])

    item = F.col("item").try_cast("bigint")
    # A stream passes displays with a watermarked ``event_time``; batch frames carry ``ts`` only.
    display_time = F.col("event_time") if "event_time" in displays.columns else F.timestamp_millis("ts")
    parts = [
        part(displays.where(F.col("item_type") == "sku_id"), display_time, item, display_ct=one),
        part(pages.where(F.col("page_id") == "good_detail"), F.col("event_time"), item, click_ct=one),
        part(carts, F.col("create_time"), F.col("sku_id"), cart_ct=one),
        part(wide, F.col("create_time"), F.col("sku_id"), F.col("order_id"),
             order_sku_num=F.coalesce(F.col("sku_num"), zero),
             order_amount=F.coalesce(F.col("split_total_amount"), zamt)),
        part(pay_wide, F.col("payment_time"), F.col("sku_id"),
             payment_amount=F.coalesce(F.col("split_total_amount"), zamt)),
        part(refunds, F.col("create_time"), F.col("sku_id"), refund_ct=F.coalesce(F.col("refund_num"), zero),
             refund_amount=F.coalesce(F.col("refund_amount"), zamt)),
        part(comments, F.col("create_time"), F.col("sku_id"), comment_ct=one,
             good_comment_ct=F.when(F.col("appraise") == "1201", one).otherwise(zero)),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("sku_id").isNotNull() & F.col("_t").isNotNull())


def product_measures(events: DataFrame, size_ms: int = WINDOW_MS) -> DataFrame:
    """Aggregate product events per window and SKU (before dimension lookups)."""
    ev = events.withColumn("win", tumble(F.col("_t"), size_ms))
    sums = [F.sum(m).alias(m) for m in PRODUCT_MEASURES if m != "order_ct"]
    # One row per (window, SKU, order) first, so the distinct order count is a count.
    per_order = ev.groupBy("win", "sku_id", "order_id").agg(*sums)
    agg = per_order.groupBy("win", "sku_id").agg(
        *[F.sum(m).alias(m) for m in PRODUCT_MEASURES if m != "order_ct"],
        F.count("order_id").alias("order_ct"))
    money = ("order_amount", "payment_amount", "refund_amount")
    return agg.select(*window_bounds(), "sku_id",
                      *[F.col(m).cast(SUM_AMOUNT).alias(m) if m in money else F.col(m) for m in PRODUCT_MEASURES])


def product_sales(wide: DataFrame, size_ms: int = WINDOW_MS) -> DataFrame:
    """The order amount and distinct orders of ``product_measures``, for reports that need no other measure."""
    return _sales(wide, "sku_id", "order_ct", size_ms)


def province_measures(wide: DataFrame, size_ms: int = WINDOW_MS) -> DataFrame:
    """Order amount and distinct orders per window and province (before lookups)."""
    return _sales(wide, "province_id", "order_count", size_ms)


def _sales(wide: DataFrame, key: str, count: str, size_ms: int) -> DataFrame:
    ev = (wide.where(F.col(key).isNotNull() & F.col("create_time").isNotNull())
          .withColumn("win", tumble(F.col("create_time"), size_ms)))
    per_order = ev.groupBy("win", key, "order_id").agg(
        F.sum(F.coalesce(F.col("split_total_amount"), F.lit(0).cast(AMOUNT))).alias("amt"))
    agg = per_order.groupBy("win", key).agg(
        F.sum("amt").alias("order_amount"), F.count("order_id").alias(count))
    return agg.select(*window_bounds(), key, F.col("order_amount").cast(SUM_AMOUNT).alias("order_amount"), count)
