"""The change job: validate the database change feed and route it by rules.

Each change record is parsed once into a VARIANT.  The payload becomes a
``map<string,string>``: numbers keep their exact decimal digits, JSON null
stays null, nested values become their JSON text.  Routing is an equi-join of
the changes with the (small, deduplicated) rule table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemart.operators.logs import ONLY, arrival, is_json_object, parse_once

MIN_FIELDS = 3  # a payload needs at least this many fields to be routed
ROUTED_COLUMNS = ["seq", "source_table", "op", "kind", "sink_table", "pk", "data"]


class EmptyRules(RuntimeError):
    """The routing rule table has no rows."""


def require_rules(rules: DataFrame) -> DataFrame:
    """``rules``, or an error if there are none, as nothing would be routed."""
    if rules.isEmpty():
        raise EmptyRules("the routing rule table is empty")
    return rules


def parse_changes(raw: DataFrame, min_fields: int = MIN_FIELDS, distinct: bool = False) -> DataFrame:
    """Distinct change records with ``table, op, data, ts`` (seconds) and a reject ``reason``.

    Rows sharing a ``seq`` are copies; each record is parsed once (see
    ``parse_once``, also for ``distinct``).
    ``bootstrap-insert`` (a snapshot row) counts as ``insert``.
    """
    parsed = parse_once(raw, "value", F.col("value"), distinct)
    data = F.try_variant_get(F.col("_v"), f"{ONLY}.data", "map<string,string>")
    typ = F.try_variant_get(F.col("_v"), f"{ONLY}.type", "string")
    time = F.try_variant_get(F.col("_v"), f"{ONLY}.ts", "variant")
    out = parsed.select(
        "seq", "value", *arrival(parsed),
        is_json_object(F.col("_v")).alias("_obj"),
        F.try_variant_get(F.col("_v"), f"{ONLY}.table", "string").alias("table"),
        F.when(typ == "bootstrap-insert", F.lit("insert")).otherwise(typ).alias("op"),
        F.explode(F.array(data)).alias("data"),  # one element: the map is built once, not for each filter that reads it
        F.when(F.schema_of_variant(time) == "BIGINT", time.cast("bigint")).alias("ts"),
    )
    # An object with at least three fields is always longer than three
    # characters as compact JSON, so the field count decides alone.
    small = F.col("data").isNull() | (F.size("data") < F.lit(max(min_fields, 1)))
    reason = (F.when(~F.col("_obj"), F.lit("parse"))
              .when(F.col("table").isNull(), F.lit("no_table"))
              .when(small, F.lit("small_data")))
    return out.withColumn("reason", reason).drop("_obj")


def change_rejects(parsed: DataFrame) -> DataFrame:
    """Change records that fail validation, with the first failing check."""
    return parsed.where(F.col("reason").isNotNull()).select("seq", "value", "reason")


def valid_changes(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNull()).select("seq", "table", "op", "data", *arrival(parsed))


def rule_state(rules: DataFrame) -> DataFrame:
    """One row per ``(source_table, operate_type)`` with its usable rule, if any.

    Identical rule rows count once.  A key with conflicting rules is marked
    ``conflict`` and routes nothing; ``kind`` is ``fact`` for kafka, ``dim``
    for hbase (any case) and null for other sink types.
    """
    distinct = rules.distinct()
    grouped = distinct.groupBy("source_table", "operate_type").agg(
        F.count(F.lit(1)).alias("n_rules"),
        F.first("sink_type").alias("sink_type"),
        F.first("sink_table").alias("sink_table"),
        F.first("sink_columns").alias("sink_columns"),
        F.first("sink_pk").alias("sink_pk"))
    return grouped.select(
        "source_table", "operate_type", "n_rules", "sink_type", "sink_table", "sink_columns",
        F.coalesce(F.col("sink_pk"), F.lit("id")).alias("pk"),
        F.when(F.col("n_rules") == 1, _kind()).alias("kind"))


def _kind():
    return F.when(F.upper("sink_type") == "KAFKA", F.lit("fact")).when(F.upper("sink_type") == "HBASE", F.lit("dim"))


def usable_rules(rules: DataFrame) -> DataFrame:
    """Rules that route: a single distinct rule with a kafka or hbase sink."""
    return rule_state(rules).where(F.col("kind").isNotNull())


def rules_in_force(rules: DataFrame, edits: DataFrame) -> DataFrame:
    """Usable rules with the time that each holds for: from ``since`` to before ``until``, null for no limit.

    An edit with action ``set`` replaces all rules of its source table and operation from its ``change_time`` on;
    ``remove``, or ``set`` without a sink, ends them.  Other actions do nothing.  Records go by the time they were
    received, so a record is routed alike whenever it is read.
    """
    routes = ["source_table", "operate_type", "kind", "sink_table", "sink_columns", "pk"]
    first = usable_rules(rules).select(*routes, F.lit(None).cast("timestamp").alias("since"))
    kind = F.when((F.col("action") == "set") & F.col("sink_table").isNotNull(), _kind())
    later = (edits.where(F.col("action").isin("set", "remove")).withColumns({"kind": kind, "pk": F.coalesce("sink_pk", F.lit("id"))})
             .select(*routes, F.col("change_time").alias("since")))
    ends = F.lead("since").over(Window.partitionBy("source_table", "operate_type").orderBy(F.asc_nulls_first("since")))
    return first.unionByName(later).withColumn("until", ends).where(F.col("kind").isNotNull())


def named_columns(routes: DataFrame) -> DataFrame:
    """The columns that rules name for dimension tables: ``sink_table, column_name``."""
    names = routes.where(F.col("kind") == "dim").select("sink_table", F.explode(F.split("sink_columns", ",")).alias("column_name"))
    return names.where(F.col("column_name") != "").distinct()


def listed_columns(columns):
    """The names in a rule's comma list; null for a null or empty list, which keeps every key."""
    return F.when(columns != "", F.split(columns, ","))


def project_payload(data, keep):
    """Keep only the payload keys that the array ``keep`` names (exact match), all if it is null.

    The names come as an array so that they are split once for each rule: inside the filter it would be done for every key.
    """
    return F.when(keep.isNull(), data).otherwise(F.map_filter(data, lambda k, _: F.array_contains(keep, k)))


def route_changes(valid: DataFrame, rules: DataFrame) -> DataFrame:
    """Valid changes joined to their usable rule, payload projected.

    ``rules`` is the rule table, or ``rules_in_force`` where the rules change.

    The rule table is a configuration table of a few rows per source table;
    the planner broadcasts it by its measured size.
    """
    timed = "since" in rules.columns
    routes = (rules if timed else usable_rules(rules)).select(
        F.col("source_table").alias("_st"), F.col("operate_type").alias("_op"),
        "kind", "sink_table", listed_columns(F.col("sink_columns")).alias("keep"), "pk", *(["since", "until"] if timed else []))
    matches = (valid["table"] == routes["_st"]) & (valid["op"] == routes["_op"])
    if timed:
        matches &= (F.coalesce(valid["recv_time"] >= routes["since"], F.lit(True))
                    & F.coalesce(valid["recv_time"] < routes["until"], F.lit(True)))
    joined = valid.join(routes, matches, "inner")
    return joined.select(
        "seq", F.col("table").alias("source_table"), "op", "kind", "sink_table", "pk",
        project_payload(F.col("data"), F.col("keep")).alias("data"), *arrival(valid))


def unrouted_changes(valid: DataFrame, rules: DataFrame) -> DataFrame:
    """Valid changes that no usable rule routes, counted per table and operation.

    Valid changes are already one row per ``seq``, so a row count is a count
    of distinct changes.
    """
    state = rule_state(rules).select(
        F.col("source_table").alias("_st"), F.col("operate_type").alias("_op"), "n_rules", "kind")
    joined = valid.join(state, (valid["table"] == state["_st"]) & (valid["op"] == state["_op"]), "left")
    reason = (F.when(F.col("n_rules").isNull(), F.lit("no_rule"))
              .when(F.col("n_rules") > 1, F.lit("conflict"))
              .when(F.col("kind").isNull(), F.lit("sink_type")))
    unrouted = joined.withColumn("reason", reason).where(F.col("reason").isNotNull())
    return (unrouted.groupBy(F.col("table").alias("source_table"), "op", "reason")
            .agg(F.count(F.lit(1)).alias("changes"))
            .select("source_table", "op", "changes", "reason"))


def dim_table_specs(rules: DataFrame) -> DataFrame:
    """The dimension tables the insert rules require: name, key and string columns."""
    ins = usable_rules(rules).where((F.col("operate_type") == "insert") & (F.col("kind") == "dim"))
    cols = F.when(F.col("sink_columns").isNull() | (F.col("sink_columns") == ""), F.array("pk")) \
        .otherwise(F.split("sink_columns", ","))
    spec = ins.select("sink_table", "pk", cols.alias("columns"), "source_table")
    return (spec.groupBy("sink_table").agg(F.min_by(F.struct("pk", "columns"), "source_table").alias("s"))
            .select("sink_table", "s.pk", "s.columns"))


def dim_table_columns(rules: DataFrame) -> DataFrame:
    """The columns of the dimension tables that the insert rules require, and which are keys.

    A table has the columns of all usable insert rules that name it and their keys.  Names stay as they are listed.
    """
    ins = usable_rules(rules).where((F.col("operate_type") == "insert") & (F.col("kind") == "dim"))
    listed = F.split(F.coalesce("sink_columns", F.lit("")), ",")
    names = ins.select("sink_table", "pk", F.explode(F.array_append(listed, F.col("pk"))).alias("column_name"))
    return (names.where(F.col("column_name") != "").groupBy("sink_table", "column_name")
            .agg(F.max(F.col("column_name") == F.col("pk")).alias("is_key")))
