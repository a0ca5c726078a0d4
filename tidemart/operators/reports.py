"""Daily dashboard reports over the summary tables.

Every report first keeps the summary rows whose window starts on the day
(a partition filter when the tables are stored partitioned by ``dt``), then
aggregates.  Top-k reports break ties by the group id, ascending, nulls last,
and number the rows 1..n.  Ratios use exact integer arithmetic with half-up
rounding.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemart.functions.numeric import int_div
from tidemart.functions.timecols import on_day, two_digit, utc_hour
from tidemart.operators.keywords import SOURCE_WEIGHTS

DEFAULT_DAY = "2024-03-06"
REPORT_SUM = "decimal(38,2)"


def report_day(day: str | _dt.date | int | None = DEFAULT_DAY) -> Column:
    """The UTC day a report is about; ``0`` or ``None`` means today."""
    return F.current_date() if day in (0, None) else F.lit(str(day)).cast("date")


def for_day(stats: DataFrame, day: str | _dt.date | int | None = DEFAULT_DAY) -> DataFrame:
    """Summary rows whose window starts on ``day`` (UTC); ``0`` or ``None`` means today."""
    d = report_day(day)
    if "dt" in stats.columns:
        return stats.where(F.col("dt") == d)
    return stats.where(on_day(F.col("stt"), d))


def _ranked(df: DataFrame, order: list[Column], n: int) -> DataFrame:
    """The first ``n`` rows by ``order``, numbered from 1 (n rows at most reach one task)."""
    top = df.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def _top_amount(stats: DataFrame, day, n: int, id_col: str, name_col: str, extra=()) -> DataFrame:
    rows = for_day(stats, day)
    agg = rows.groupBy(id_col, name_col).agg(
        F.sum("order_amount").cast(REPORT_SUM).alias("order_amount"), *extra)
    agg = agg.where(F.col("order_amount") > 0)
    out = _ranked(agg, [F.col("order_amount").desc(), F.col(id_col).asc_nulls_last()], n)
    return out


def gmv(product_stats: DataFrame, day=DEFAULT_DAY) -> DataFrame:
    """Total order amount of the day; 0.00 when there is none.  Always one row."""
    return for_day(product_stats, day).agg(
        F.coalesce(F.sum("order_amount"), F.lit(0)).cast(REPORT_SUM).alias("gmv"))


def top_spus(product_stats: DataFrame, day=DEFAULT_DAY, n: int = 10) -> DataFrame:
    """Product families by order amount; ``order_ct`` adds the per-SKU order counts."""
    out = _top_amount(product_stats, day, n, "spu_id", "spu_name", [F.sum("order_ct").cast("long").alias("order_ct")])
    return out.select("rank", "spu_id", "spu_name", "order_amount", "order_ct")


def top_categories(product_stats: DataFrame, day=DEFAULT_DAY, n: int = 4) -> DataFrame:
    out = _top_amount(product_stats, day, n, "category3_id", "category3_name")
    return out.select("rank", "category3_id", "category3_name", "order_amount")


def top_brands(product_stats: DataFrame, day=DEFAULT_DAY, n: int = 20) -> DataFrame:
    out = _top_amount(product_stats, day, n, "tm_id", "tm_name")
    return out.select("rank", "tm_id", "tm_name", "order_amount")


def keyword_score(source: Column, ct: Column) -> Column:
    weight = F.lit(0)
    for name, w in SOURCE_WEIGHTS.items():
        weight = F.when(source == name, F.lit(w)).otherwise(weight)
    return ct * weight


def top_keywords(keyword_stats: DataFrame, day=DEFAULT_DAY, n: int = 20) -> DataFrame:
    """Keywords by weighted score, highest first; zero scores stay."""
    rows = for_day(keyword_stats, day)
    agg = rows.groupBy("keyword").agg(F.sum(keyword_score(F.col("source"), F.col("ct"))).cast("long").alias("score"))
    out = _ranked(agg, [F.col("score").desc(), F.col("keyword").asc_nulls_last()], n)
    return out.select("rank", "keyword", "score")


def sales_by_province(province_stats: DataFrame, day=DEFAULT_DAY) -> DataFrame:
    rows = for_day(province_stats, day)
    return rows.groupBy("province_id", "province_name").agg(
        F.sum("order_amount").cast(REPORT_SUM).alias("order_amount"))


def visitors_by_type(visitor_stats: DataFrame, day=DEFAULT_DAY) -> DataFrame:
    rows = for_day(visitor_stats, day)
    m = ["uv_ct", "pv_ct", "sv_ct", "uj_ct", "dur_sum"]
    return rows.groupBy("is_new").agg(*[F.sum(c).cast("long").alias(c) for c in m])


def ratio_half_up(num: Column, den: Column, scale: int) -> Column:
    """``round(num / den, scale)`` rounding half up, exact for non-negative integers.

    Returns the scaled integer, e.g. 2.50 at scale 2 is 250.
    """
    f = 10 ** scale
    return int_div(num * F.lit(2 * f) + den, den * F.lit(2))


def _as_decimal(scaled: Column, scale: int, precision: int = 20) -> Column:
    return (scaled.cast(f"decimal({precision},0)") / F.lit(10 ** scale)).cast(f"decimal({precision},{scale})")


def visitor_ratio_columns(uv: Column, pv: Column, sv: Column, uj: Column, dur: Column) -> dict[str, Column]:
    """Bounce rate (%), seconds per visit and pages per visit, each 0 when uv or sv is 0."""
    ok = (uv != 0) & (sv != 0)
    bounce = ratio_half_up(uj * F.lit(100), sv, 2)
    ms = ratio_half_up(dur, sv, 0)
    secs = ratio_half_up(ms, F.lit(1000), 1)
    pages = ratio_half_up(pv, sv, 2)
    zero = F.lit(0).cast("long")
    return {
        "bounce_rate": _as_decimal(F.when(ok, bounce).otherwise(zero), 2),
        "avg_seconds": _as_decimal(F.when(ok, secs).otherwise(zero), 1),
        "pages_per_visit": _as_decimal(F.when(ok, pages).otherwise(zero), 2),
    }


def visitor_ratios(visitor_stats: DataFrame, day=DEFAULT_DAY) -> DataFrame:
    t = visitors_by_type(visitor_stats, day)
    r = visitor_ratio_columns(F.col("uv_ct"), F.col("pv_ct"), F.col("sv_ct"), F.col("uj_ct"), F.col("dur_sum"))
    return t.select("is_new", "uv_ct", "pv_ct", *[c.alias(k) for k, c in r.items()])


METRICS = ["uv", "pv", "bounce_rate", "avg_seconds", "pages_per_visit"]


def new_vs_returning(visitor_stats: DataFrame, day=DEFAULT_DAY) -> DataFrame:
    """Five metric rows with the new ('1') and old (anything else) side by side."""
    t = visitors_by_type(visitor_stats, day).withColumn(
        "side", F.when(F.col("is_new") == "1", F.lit("new")).otherwise(F.lit("old")))
    m = ["uv_ct", "pv_ct", "sv_ct", "uj_ct", "dur_sum"]
    sides = t.groupBy("side").agg(*[F.sum(c).alias(c) for c in m])
    r = visitor_ratio_columns(F.col("uv_ct"), F.col("pv_ct"), F.col("sv_ct"), F.col("uj_ct"), F.col("dur_sum"))
    dec = "decimal(20,2)"
    vals = sides.select("side", F.col("uv_ct").cast(dec).alias("uv"), F.col("pv_ct").cast(dec).alias("pv"),
                        *[r[k].cast(dec).alias(k) for k in METRICS[2:]])
    long = vals.select("side", F.explode(F.array(
        *[F.struct(F.lit(k).alias("metric"), F.col(k).alias("v")) for k in METRICS])).alias("e"))
    agg = long.groupBy(F.col("e.metric").alias("metric")).agg(
        F.max(F.when(F.col("side") == "new", F.col("e.v"))).alias("new"),
        F.max(F.when(F.col("side") == "old", F.col("e.v"))).alias("old"))
    # The five metric names are fixed, so this frame is bounded by construction.
    names = visitor_stats.sparkSession.createDataFrame([(k, i) for i, k in enumerate(METRICS)], "metric string, i int")
    zero = F.lit(0).cast(dec)
    return (F.broadcast(names).join(agg, "metric", "left")
            .select("metric", F.coalesce("new", zero).alias("new"), F.coalesce("old", zero).alias("old"), "i")
            .orderBy("i").drop("i"))


def hourly_traffic(visitor_stats: DataFrame, day=DEFAULT_DAY) -> DataFrame:
    rows = for_day(visitor_stats, day)
    return rows.groupBy(utc_hour(F.col("stt")).alias("hr")).agg(
        F.sum("uv_ct").cast("long").alias("uv_ct"), F.sum("pv_ct").cast("long").alias("pv_ct"),
        F.sum("uj_ct").cast("long").alias("uj_ct"),
        F.coalesce(F.sum(F.when(F.col("is_new") == "1", F.col("uv_ct"))), F.lit(0)).cast("long").alias("new_uv"))


def hourly_traffic_filled(visitor_stats: DataFrame, day=DEFAULT_DAY) -> DataFrame:
    """Exactly 24 rows '00'..'23'; hours without rows are 0."""
    spark = visitor_stats.sparkSession
    hours = spark.range(24).select(F.col("id").cast("int").alias("hr"))
    hourly = hourly_traffic(visitor_stats, day)
    zero = F.lit(0).cast("long")
    # At most 24 hourly rows: bounded, so broadcasting it is safe.
    return (hours.join(F.broadcast(hourly), "hr", "left")
            .select(two_digit(F.col("hr")).alias("hr"), F.coalesce("uv_ct", zero).alias("uv_ct"),
                    F.coalesce("pv_ct", zero).alias("pv_ct"), F.coalesce("new_uv", zero).alias("new_uv"))
            .orderBy("hr"))


def total_pv(visitor_stats: DataFrame, day=DEFAULT_DAY) -> DataFrame:
    return for_day(visitor_stats, day).agg(F.coalesce(F.sum("pv_ct"), F.lit(0)).cast("long").alias("pv_ct"))


def total_uv(visitor_stats: DataFrame, day=DEFAULT_DAY) -> DataFrame:
    return for_day(visitor_stats, day).agg(F.coalesce(F.sum("uv_ct"), F.lit(0)).cast("long").alias("uv_ct"))
