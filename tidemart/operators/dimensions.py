"""Dimension tables: apply routed changes, look up current rows.

A dimension row is kept as ``(sink_table, id, row map<string,string>)`` so one
job serves every dimension table the rules name.  Applying changes is an
aggregation, not a replay loop: per key, the last delete is found, and per
column the value of the latest later change that carries the column wins.
Every step is a grouped aggregate with a map-side partial step, so a hot key
does not pile up in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemart.functions.timecols import parse_utc_time
from tidemart.sources.tables import DIM_COLUMNS

BASE_SEQ = -1  # the rows as they stood before the feed sort before every change


def base_rows(dims: dict[str, DataFrame]) -> DataFrame:
    """The starting dimension tables as ``(sink_table, key, seq, op, data)`` rows."""
    parts = []
    for name, df in dims.items():
        cols = df.columns
        row = F.create_map(*[x for c in cols for x in (F.lit(c), F.col(c))])
        parts.append(df.select(F.lit(name).alias("sink_table"), F.col(cols[0]).alias("key"),
                               F.lit(BASE_SEQ).cast("long").alias("seq"), F.lit("insert").alias("op"),
                               row.alias("data")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def dim_changes(routed: DataFrame) -> DataFrame:
    """Routed dimension changes keyed by their primary-key value; keyless ones dropped."""
    dims = routed.where(F.col("kind") == "dim")
    return (dims.select("sink_table", F.element_at("data", F.col("pk")).alias("key"), "seq", "op", "data")
            .where(F.col("key").isNotNull()))


def apply_changes(base: DataFrame, changes: DataFrame) -> DataFrame:
    """Current row per ``(sink_table, id)`` after applying ``changes`` in seq order.

    Insert and update set the columns they carry (explicit null included);
    absent columns keep their value; delete removes the key; a later upsert
    brings it back.  Re-applying the same changes gives the same result.
    """
    events = base.unionByName(changes)
    is_del = F.col("op") == "delete"
    keys = events.groupBy("sink_table", "key").agg(
        F.max(F.when(is_del, F.col("seq"))).alias("del_seq"),
        F.max(F.when(~is_del, F.col("seq"))).alias("up_seq"))
    alive = keys.where(F.col("up_seq").isNotNull() &
                       (F.col("del_seq").isNull() | (F.col("up_seq") > F.col("del_seq"))))
    cells = (events.where(~is_del)
             .select("sink_table", "key", "seq", F.explode("data").alias("col", "value")))
    live = cells.join(alive, ["sink_table", "key"], "inner").where(
        F.col("del_seq").isNull() | (F.col("seq") > F.col("del_seq")))
    latest = live.groupBy("sink_table", "key", "col").agg(
        F.max_by(F.struct("value"), "seq").alias("v"))
    rows = latest.groupBy("sink_table", "key").agg(
        F.map_from_entries(F.collect_list(F.struct("col", F.col("v.value")))).alias("row"))
    return rows.select("sink_table", F.col("key").alias("id"), "row")


def snapshot_by_table(dims: dict[str, DataFrame], changes: DataFrame) -> DataFrame:
    """``apply_changes`` run per dimension table, the results stacked.

    Same rows as applying everything at once, but each table's keys and cells
    stay in their own branch, so a lookup that filters one table prunes the
    other tables' scans and aggregates entirely.
    """
    parts = [apply_changes(base_rows({name: df}), changes.where(F.col("sink_table") == name))
             for name, df in dims.items()]
    none = base_rows(dict([next(iter(dims.items()))])).limit(0)
    out = apply_changes(none, changes.where(~F.col("sink_table").isin(*dims)))  # tables that only the rules name
    for part in parts:
        out = out.unionByName(part)
    return out


def dimension_table(snapshot: DataFrame, name: str, columns: list[str] | None = None) -> DataFrame:
    """One dimension table of a snapshot with its columns as text."""
    cols = columns or DIM_COLUMNS[name]
    rows = snapshot.where(F.col("sink_table") == name)
    return rows.select(*[F.element_at("row", F.lit(c)).alias(c) for c in cols])


def _as_long(c: str):
    return F.col(c).try_cast("bigint")


def _unique_by_id(df: DataFrame) -> DataFrame:
    """Keep one row per numeric id (the least text id) so lookups never multiply rows."""
    cols = [c for c in df.columns if c not in ("id", "_id_text")]
    return (df.where(F.col("id").isNotNull()).groupBy("id")
            .agg(F.min_by(F.struct(*cols), "_id_text").alias("r"))
            .select("id", *[F.col(f"r.{c}").alias(c) for c in cols]))


def typed_sku(snapshot: DataFrame) -> DataFrame:
    """Current SKUs typed for lookups."""
    t = dimension_table(snapshot, "dim_sku_info")
    return _unique_by_id(t.select(
        _as_long("id").alias("id"), F.col("id").alias("_id_text"), _as_long("spu_id").alias("spu_id"),
        F.col("price").try_cast("decimal(16,2)").alias("price"), "sku_name", "sku_desc",
        F.col("weight").try_cast("decimal(16,2)").alias("weight"), _as_long("tm_id").alias("tm_id"),
        _as_long("category3_id").alias("category3_id"), parse_utc_time(F.col("create_time")).alias("create_time")))


def typed_named(snapshot: DataFrame, name: str, name_col: str, alias: str) -> DataFrame:
    """A parent dimension as ``(id bigint, <alias> string)``."""
    t = dimension_table(snapshot, name)
    return _unique_by_id(t.select(_as_long("id").alias("id"), F.col("id").alias("_id_text"),
                                  F.col(name_col).alias(alias)))


def typed_province(snapshot: DataFrame) -> DataFrame:
    t = dimension_table(snapshot, "dim_base_province")
    return _unique_by_id(t.select(
        _as_long("id").alias("id"), F.col("id").alias("_id_text"), F.col("name").alias("province_name"),
        "area_code", "iso_code", "iso_3166_2"))


def enrich_products(stats: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Add SKU, product-family, brand and category names after aggregation.

    Each lookup is a left join on a unique key, so rows never multiply; a miss
    leaves nulls and a key survives a missing parent.  The planner picks
    broadcast or shuffle joins from the measured size of each dimension.
    """
    sku = typed_sku(snapshot).select(
        F.col("id").alias("sku_id"), "sku_name", F.col("price").alias("sku_price"), "spu_id", "tm_id",
        "category3_id")
    spu = typed_named(snapshot, "dim_spu_info", "spu_name", "spu_name").withColumnRenamed("id", "spu_id")
    tm = typed_named(snapshot, "dim_base_trademark", "tm_name", "tm_name").withColumnRenamed("id", "tm_id")
    c3 = typed_named(snapshot, "dim_base_category3", "name", "category3_name") \
        .withColumnRenamed("id", "category3_id")
    return (stats.join(sku, "sku_id", "left").join(spu, "spu_id", "left")
            .join(tm, "tm_id", "left").join(c3, "category3_id", "left"))


def enrich_provinces(stats: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Add the province name and codes by numeric province id."""
    prov = typed_province(snapshot).withColumnRenamed("id", "province_id")
    return stats.join(prov, "province_id", "left")
