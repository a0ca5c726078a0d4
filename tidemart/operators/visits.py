"""Visits, bounces and disorder measured on page logs.

None of these operators puts all rows of one device into one task.  A device
may send a large share of all traffic (a shop kiosk), so ordered logic is
cut into short time buckets per device, and the few rows whose neighbour sits
in the next bucket are resolved with a small join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemart.functions.timecols import utc_day_of_ms
from tidemart.operators.logs import arrival, session_entries

BOUNCE_TIMEOUT_MS = 10_000
VISIT_COLUMNS = ["seq", "mid", "day", "uid", "vc", "ch", "ar", "is_new", "page_id", "ts", "event_time"]
BOUNCE_COLUMNS = ["seq", "mid", "uid", "vc", "ch", "ar", "is_new", "page_id", "ts", "event_time"]


def unique_visits(pages: DataFrame) -> DataFrame:
    """First visit start of each device on each UTC day, by least ``(ts, seq)``.

    A grouped ``min`` over a struct: the partial aggregate runs map-side, so a
    busy device never lands whole in one task.
    """
    entries = session_entries(pages).withColumn("day", utc_day_of_ms(F.col("ts")))
    first = F.min(F.struct("ts", "seq", "uid", "vc", "ch", "ar", "is_new", "page_id", "event_time",
                           *arrival(pages))).alias("f")
    return (entries.groupBy("mid", "day").agg(first)
            .select("f.seq", "mid", "day", "f.uid", "f.vc", "f.ch", "f.ar", "f.is_new", "f.page_id", "f.ts",
                    "f.event_time", *[f"f.{c}" for c in arrival(pages)]))


def next_page(pages: DataFrame, within_ms: int = BOUNCE_TIMEOUT_MS) -> DataFrame:
    """Each visit start with the device's next page log, when that comes within ``within_ms``.

    Page logs are bucketed per device into ``within_ms`` slices of ``ts``.
    Inside a slice, ``lead`` over ``(ts, seq)`` finds the next row.  The last
    row of a slice can only be followed within the bound by the first row of
    the next slice, which a small join supplies.  Output: the entry's columns
    plus ``next_seq, next_ts, next_page_id`` (null when nothing follows within
    the bound).
    """
    bucket = F.floor(F.col("ts") / F.lit(within_ms))
    rows = pages.withColumn("_b", bucket).withColumn(
        "_entry", F.col("last_page_id").isNull() | (F.col("last_page_id") == ""))
    w = Window.partitionBy("mid", "_b").orderBy("ts", "seq")
    ordered = rows.select(
        "*",
        F.lead("seq").over(w).alias("_n_seq"),
        F.lead("ts").over(w).alias("_n_ts"),
        F.lead("page_id").over(w).alias("_n_page"),
        F.row_number().over(w).alias("_rn"),
    )
    entries = ordered.where("_entry")
    firsts = ordered.where(F.col("_rn") == 1).select(
        "mid", (F.col("_b") - 1).alias("_b"),
        F.col("seq").alias("_f_seq"), F.col("ts").alias("_f_ts"), F.col("page_id").alias("_f_page"))
    inside = entries.where(F.col("_n_seq").isNotNull())
    last = entries.where(F.col("_n_seq").isNull()).join(firsts, ["mid", "_b"], "left") \
        .withColumn("_n_seq", F.col("_f_seq")).withColumn("_n_ts", F.col("_f_ts")) \
        .withColumn("_n_page", F.col("_f_page")).drop("_f_seq", "_f_ts", "_f_page")
    both = inside.unionByName(last)
    near = F.col("_n_seq").isNotNull() & (F.col("_n_ts") - F.col("ts") < F.lit(within_ms))
    return (both.withColumn("next_seq", F.when(near, F.col("_n_seq")))
            .withColumn("next_ts", F.when(near, F.col("_n_ts")))
            .withColumn("next_page_id", F.when(near, F.col("_n_page")))
            .drop("_b", "_entry", "_n_seq", "_n_ts", "_n_page", "_rn"))


def bounces(pages: DataFrame, within_ms: int = BOUNCE_TIMEOUT_MS) -> DataFrame:
    """Visit starts not followed by another page of the same device within the timeout.

    Only the last page of a device in a slice of ``within_ms`` can be a bounce,
    and only the first page of the next slice can follow it in time.  So each
    page counts for the window that starts with its slice and for the one
    before, and one aggregate, the same in batch and in a stream, finds both.
    """
    both = F.window("event_time", f"{2 * within_ms} milliseconds", f"{within_ms} milliseconds")
    own = F.unix_millis("_w.start") + within_ms > F.col("ts")
    rest = [c for c in BOUNCE_COLUMNS if c not in ("ts", "seq", "mid")]
    ends = pages.withColumn("_w", both).groupBy("mid", "_w").agg(
        F.max(F.when(own, F.struct("ts", "seq", *rest, "last_page_id"))).alias("_e"), F.min(F.when(~own, F.col("ts"))).alias("_next"))
    alone = F.col("_next").isNull() | (F.col("_next") - F.col("_e.ts") >= within_ms)
    return session_entries(ends.where(F.col("_e").isNotNull() & alone).select("mid", "_e.*")).select(*BOUNCE_COLUMNS)


def second_pages(pages: DataFrame, within_ms: int = BOUNCE_TIMEOUT_MS) -> DataFrame:
    """The page that follows a visit start within the timeout (non-empty page id)."""
    followed = next_page(pages, within_ms).where(
        F.col("next_seq").isNotNull() & F.col("next_page_id").isNotNull() & (F.col("next_page_id") != ""))
    return followed.select(F.col("seq").alias("entry_seq"), F.col("next_seq").alias("seq"), "mid",
                           F.col("next_page_id").alias("page_id"), F.col("next_ts").alias("ts"))


def late_rows(pages: DataFrame, delay_ms: int = 1_000, chunk: int = 1_000_000, key_col: str = "mid",
              time_col: str = "ts", within: tuple[str, ...] = ()) -> DataFrame:
    """Rows whose ``time_col`` (epoch ms) is more than ``delay_ms`` behind the newest of all smaller seqs.

    The running maximum over the whole topic is built from fixed seq chunks:
    a per-chunk maximum, a prefix maximum over the (small) chunk table, and a
    running maximum inside each chunk.  No task ever holds more than one chunk.
    With ``within``, only rows that agree in those columns are compared.
    Output: ``seq, <key_col>, ts, behind_ms``.
    """
    rows = pages.select("seq", *dict.fromkeys([key_col, *within]), F.col(time_col).alias("ts")) \
        .withColumn("_c", F.floor(F.col("seq") / F.lit(chunk)))
    per_chunk = rows.groupBy(*within, "_c").agg(F.max("ts").alias("_cmax"))
    before = per_chunk.select(
        *within, "_c", F.max("_cmax").over(Window.partitionBy(*within).orderBy("_c").rowsBetween(Window.unboundedPreceding, -1)).alias("_prev"))
    inner = Window.partitionBy(*within, "_c").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    seen = rows.withColumn("_run", F.max("ts").over(inner)).join(before, [*within, "_c"], "left")
    newest = F.greatest(F.col("_run"), F.col("_prev"))
    return (seen.withColumn("behind_ms", newest - F.col("ts"))
            .where(F.col("behind_ms") > F.lit(delay_ms))
            .select("seq", *dict.fromkeys([key_col, *within]), "ts", "behind_ms"))
