"""Log cleaning: decode, parse, repair the new-visitor flag, split by kind.

A raw line is URL-decoded as UTF-8 (so a literal ``+`` becomes a space and a
stray ``%`` makes the line undecodable), parsed once into a VARIANT, and every
field is read from that one parse.  Lines that fail are kept as rejects with a
reason so nothing disappears silently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemart.functions.timecols import ms_to_ts, utc_day_of_ms

CLEAN_COLUMNS = ["seq", "mid", "uid", "vc", "ch", "ar", "is_new", "kind", "page_id", "last_page_id", "item",
                 "item_type", "during_time", "ts", "n_display"]
PAGE_COLUMNS = ["seq", "mid", "uid", "vc", "ch", "ar", "is_new", "page_id", "last_page_id", "item", "item_type",
                "during_time", "ts", "event_time"]
START_COLUMNS = ["seq", "mid", "uid", "vc", "ch", "ar", "is_new", "entry", "loading_time", "open_ad_id",
                 "open_ad_ms", "open_ad_skip_ms", "ts"]
NUMERIC_VARIANT = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DECIMAL", "DOUBLE", "FLOAT")


def _get(v: Column, path: str, dtype: str = "string") -> Column:
    return F.try_variant_get(v, path, dtype)


ONLY = "$[0]"  # where ``parse_once`` leaves a message's value


def is_json_object(v: Column) -> Column:
    """The parsed text is one JSON object (not an array, scalar or JSON null) and nothing else."""
    alone = (_get(v, "$[1]", "int") == 0) & _get(v, "$[2]", "variant").isNull()
    return F.coalesce(alone & _get(v, ONLY, "struct<>").isNotNull(), F.lit(False))


def parse_once(raw: DataFrame, text_col: str, text: Column, distinct: bool = False) -> DataFrame:
    """One row per ``seq`` with its text, when it was received and the JSON in it, parsed once, as ``_v``; else null.

    Rows sharing a ``seq`` are copies of one message, so grouping by ``seq``
    removes them; only the text is shuffled for that.  With ``distinct``, ``raw``
    holds no copies any more, as in a micro-batch, and nothing is grouped.  The
    parse is exploded from an array of one element on purpose: filters on parsed
    fields then stay above it instead of being pushed into the scan, where
    Catalyst would inline (and repeat) the parse once per referenced field.

    The parser ignores what follows a value, so the text is read as the first
    element of an array whose second must be the 0 put there.  Fields are read
    straight from that array, below ``ONLY``; ``is_json_object`` tells whether
    the text holds anything besides: two messages on one line, or text after
    the object.
    """
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit(",0]")))
    if not distinct:
        raw = raw.groupBy("seq").agg(*[F.any_value(c).alias(c) for c in (text_col, *arrival(raw))])
    return raw.select("seq", text_col, *arrival(raw), F.explode(F.array(listed)).alias("_v"))


def arrival(df: DataFrame) -> list[str]:
    """The column with the time when a message was received, if ``df`` has it: streams keep their state by it."""
    return [c for c in ("recv_time",) if c in df.columns]


def parse_lines(raw: DataFrame, decode: bool = True, distinct: bool = False) -> DataFrame:
    """Parse distinct raw lines into typed log fields and a reject reason.

    Output columns: ``seq, line, reason`` (null for clean logs) and the parsed
    fields used downstream.  For ``distinct`` see ``parse_once``.
    """
    text = F.try_url_decode(F.col("line")) if decode else F.col("line")
    parsed = parse_once(raw, "line", text, distinct)
    v = F.col("_v")
    ts_variant = F.try_variant_get(v, f"{ONLY}.ts", "variant")
    ts_type = F.schema_of_variant(ts_variant)
    ts_numeric = F.startswith(ts_type, F.lit("BIGINT")) | F.startswith(ts_type, F.lit("INT")) | \
        F.startswith(ts_type, F.lit("DECIMAL")) | F.startswith(ts_type, F.lit("DOUBLE")) | \
        F.startswith(ts_type, F.lit("FLOAT")) | F.startswith(ts_type, F.lit("SMALLINT")) | \
        F.startswith(ts_type, F.lit("TINYINT"))
    ts = F.when(ts_numeric, _get(v, f"{ONLY}.ts", "bigint"))
    start = _get(v, f"{ONLY}.start", "map<string,variant>")
    launched = F.coalesce(F.size(start), F.lit(0)) > 0

    def of_start(name: str, dtype: str = "string") -> Column:
        """A field of ``start``, looked for in app launches only: looking for what is missing takes longest."""
        return F.when(launched, _get(v, f"{ONLY}.start.{name}", dtype)).alias(name)

    display = _get(v, f"{ONLY}.display", "array<variant>")
    out = parsed.select(
        "seq", "line", *arrival(parsed),
        (v.isNull() & text.isNull()).alias("_bad_decode"),
        is_json_object(v).alias("_is_obj"),
        _get(v, f"{ONLY}.common.mid").alias("mid"),
        _get(v, f"{ONLY}.common.uid").alias("uid"),
        _get(v, f"{ONLY}.common.vc").alias("vc"),
        _get(v, f"{ONLY}.common.ch").alias("ch"),
        _get(v, f"{ONLY}.common.ar").alias("ar"),
        _get(v, f"{ONLY}.common.is_new").alias("is_new_claim"),
        F.when(launched, F.lit("start")).otherwise(F.lit("page")).alias("kind"),
        _get(v, f"{ONLY}.page.page_id").alias("page_id"),
        _get(v, f"{ONLY}.page.last_page_id").alias("last_page_id"),
        _get(v, f"{ONLY}.page.item").alias("item"),
        _get(v, f"{ONLY}.page.item_type").alias("item_type"),
        _get(v, f"{ONLY}.page.during_time", "bigint").alias("during_time"),
        ts.alias("ts"),
        of_start("entry"),
        of_start("loading_time", "bigint"),
        of_start("open_ad_id", "bigint"),
        of_start("open_ad_ms", "bigint"),
        of_start("open_ad_skip_ms", "bigint"),
        display.alias("display"),
    )
    reason = (F.when(F.col("_bad_decode"), F.lit("decode"))
              .when(~F.col("_is_obj"), F.lit("parse"))
              .when(F.col("mid").isNull(), F.lit("no_mid"))
              .when(F.col("ts").isNull(), F.lit("no_ts")))
    return (out.withColumn("reason", reason)
            .withColumn("n_display", F.coalesce(F.size("display"), F.lit(0)).cast("int"))
            .drop("_bad_decode", "_is_obj"))


def log_rejects(parsed: DataFrame) -> DataFrame:
    """Lines that cannot be decoded or parsed, or lack a device or time."""
    return parsed.where(F.col("reason").isNotNull()).select("seq", "line", "reason")


def first_new_days(clean: DataFrame) -> DataFrame:
    """Per device, the least UTC day on which it claimed to be new.

    A plain aggregate: the partial step runs before the shuffle, so a device
    that sends a large share of all lines costs one row per task, not a hot
    partition.
    """
    return (clean.where(F.col("is_new_claim") == "1")
            .groupBy("mid")
            .agg(F.min(utc_day_of_ms(F.col("ts"))).alias("first_new_day"),
                 F.count(F.lit(1)).alias("claims")))


def repair_new_flag(parsed: DataFrame, firsts: DataFrame | None = None) -> DataFrame:
    """Clean logs with ``is_new`` repaired: a '1' claim only counts on the first day.

    ``firsts`` (``mid, first_new_day``) gives each device's first day; by
    default it is the least claiming day in ``parsed``.  Only claiming rows
    need it, so only they go through the join; the rest pass through
    untouched.  The join is planned by size at run time (AQE broadcasts the
    per-device table when it is small and splits skewed devices when not).
    """
    clean = parsed.where(F.col("reason").isNull()).drop("reason", "line")
    if firsts is None:
        firsts = first_new_days(clean)
    firsts = firsts.select("mid", "first_new_day")
    claims = clean.where(F.col("is_new_claim") == "1").join(firsts, "mid", "left")
    repaired = claims.withColumn(
        "is_new", F.when(utc_day_of_ms(F.col("ts")) == F.col("first_new_day"), F.lit("1")).otherwise(F.lit("0"))
    ).drop("first_new_day")
    others = clean.where(F.col("is_new_claim").isNull() | (F.col("is_new_claim") != "1")) \
        .withColumn("is_new", F.col("is_new_claim"))
    return repaired.unionByName(others).drop("is_new_claim")


def first_claims_in_order(parsed: DataFrame) -> DataFrame:
    """Per device, the UTC day of its first '1' claim in topic (``seq``) order."""
    clean = parsed.where(F.col("reason").isNull() & (F.col("is_new_claim") == "1"))
    return clean.groupBy("mid").agg(F.min_by(utc_day_of_ms(F.col("ts")), F.col("seq")).alias("first_new_day"))


def repair_counts(parsed: DataFrame) -> DataFrame:
    """Per claiming device: first new day, claims, and claims turned into '0'."""
    clean = parsed.where(F.col("reason").isNull())
    day = utc_day_of_ms(F.col("ts"))
    claims = clean.where(F.col("is_new_claim") == "1").select("mid", day.alias("day"))
    per_day = claims.groupBy("mid", "day").agg(F.count(F.lit(1)).alias("n"))
    return (per_day.groupBy("mid")
            .agg(F.min("day").alias("first_new_day"),
                 F.sum("n").alias("claims"),
                 F.min_by("n", "day").alias("_first"))
            .select("mid", "first_new_day", "claims", (F.col("claims") - F.col("_first")).alias("repaired")))


def clean_logs(logs: DataFrame) -> DataFrame:
    """The clean-log table: one row per message with its kind."""
    return logs.select(*CLEAN_COLUMNS)


def start_logs(logs: DataFrame) -> DataFrame:
    """App launches: logs whose ``start`` object is non-empty."""
    return logs.where(F.col("kind") == "start").select(*START_COLUMNS)


def page_logs(logs: DataFrame) -> DataFrame:
    """Every clean log that is not a start log, with ``event_time``."""
    return logs.where(F.col("kind") == "page").withColumn("event_time", ms_to_ts(F.col("ts")))


def display_logs(pages: DataFrame) -> DataFrame:
    """One row per displayed item of a page log, with its 0-based position."""
    shown = pages.where(F.col("n_display") > 0).select(
        "seq", "page_id", "mid", "is_new", "ts", *arrival(pages), F.posexplode("display").alias("pos", "_e"))
    e = F.col("_e")
    return shown.select(
        "seq", F.col("pos").cast("int").alias("pos"), "page_id", "mid", "is_new",
        _get(e, "$.item").alias("item"),
        _get(e, "$.item_type").alias("item_type"),
        _get(e, "$.display_type").alias("display_type"),
        _get(e, "$.order", "bigint").alias("display_order"),
        _get(e, "$.pos_id", "bigint").alias("pos_id"),
        "ts", *arrival(pages))


def starts_visit() -> Column:
    """The page log has no previous page (null or empty, not blank)."""
    return F.col("last_page_id").isNull() | (F.col("last_page_id") == "")


def session_entries(pages: DataFrame) -> DataFrame:
    """Page logs that start a visit."""
    return pages.where(starts_visit())
