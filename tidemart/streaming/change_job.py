"""The change job as a stream: validate, route by the current rules, store.

The routing rules are a small configuration table and are re-read for every
micro-batch (run with a trigger interval of at most five seconds, the rules
never lag more than that); an empty rule table stops the job.  Fact rows are
written by sink table (``facts``) and, as their payload alone, by topic name
for other systems (``topics``).  Dimension changes are folded into the stored
dimension rows (``dimension_job``).  Everything is written by micro-batch, so
a batch that runs again replaces what it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemart.operators import changes, dimensions
from tidemart.sources.tables import DB_CHANGES
from tidemart.sources.topics import ensure_folder, once_per_seq, read_topic
from tidemart.streaming import dimension_job
from tidemart.streaming.runner import run_batches, write_batch

ROUTED = ("seq long, source_table string, op string, kind string, sink_table string, pk string, data map<string,string>, "
          "recv_time timestamp, batch_id long, topic string")


def route_batch(batch: DataFrame, batch_id: int, root: str, load_rules, load_edits=None) -> None:
    """Route one micro-batch of change records by the rules as they are now, or as their edits say for each record's time."""
    rules = changes.require_rules(load_rules())
    text = F.when(F.col("reason").isNotNull(), F.col("value"))  # only rejects need it
    parsed = changes.parse_changes(batch, distinct=True).withColumn("value", text).persist()
    try:
        routes = changes.usable_rules(rules) if load_edits is None else changes.rules_in_force(rules, load_edits())
        routed = changes.route_changes(changes.valid_changes(parsed), rules if load_edits is None else routes).persist()
        facts = routed.where(F.col("kind") == "fact").withColumn("topic", F.col("sink_table"))
        write_batch(facts, f"{root}/facts", batch_id, ("topic",))
        write_batch(facts.select(F.upper("sink_table").alias("topic"), F.to_json("data").alias("value")), f"{root}/topics", batch_id, ("topic",))
        write_batch(routed.where(F.col("kind") == "dim"), f"{root}/dim_changes", batch_id)
        dims = dimensions.dim_changes(routed)
        dimension_job.store_changes(batch.sparkSession, root, dims, batch_id)
        stored = dims.where("op <> 'delete'").select("sink_table", F.explode(F.map_keys("data")).alias("column_name"))
        write_batch(changes.named_columns(routes).union(stored).distinct(), f"{root}/dim_columns", batch_id)
        write_batch(changes.change_rejects(parsed), f"{root}/change_rejects", batch_id)
        routed.unpersist()
    finally:
        parsed.unpersist()


def ensure_dim_tables(spark: SparkSession, rules: DataFrame, root: str) -> dict[str, T.StructType]:
    """Create, once, an empty table for every dimension the insert rules require; returns the stored tables' schemas.

    All columns are text, keys first.  A table that exists is left alone (write
    mode ``ignore``).  The rule table is configuration (a row per source table
    and operation), so its few columns are read on the driver.
    """
    exact = spark.newSession()  # names that differ only in case are different columns
    exact.conf.set("spark.sql.caseSensitive", "true")
    columns: dict[str, list[tuple]] = {}
    for row in changes.dim_table_columns(rules).collect():
        columns.setdefault(row["sink_table"], []).append((not row["is_key"], row["column_name"]))
    stored = {}
    for table, names in sorted(columns.items()):
        schema = T.StructType([T.StructField(name, T.StringType()) for _, name in sorted(names)])
        exact.createDataFrame([], schema).write.mode("ignore").parquet(f"{root}/dims/{table}")
        stored[table] = exact.read.parquet(f"{root}/dims/{table}").schema
    return stored


def run_change_job(spark: SparkSession, topic: str, root: str, load_rules, landed: dict[str, DataFrame],
                   files_per_batch: int | None = None, trigger: dict | None = None, load_edits=None):
    """Run the change stream; ``load_rules()`` returns the rule table when called, ``landed`` are the dimension tables before the feed.

    ``load_edits()`` returns the timed edits of the rules, if these are kept (``changes.rules_in_force``).

    Run it with ``trigger=LIVE`` in production so the rules are re-read at least every five seconds.
    """
    ensure_dim_tables(spark, load_rules(), root)
    dimension_job.seed(spark, root, landed)
    return run_batches(once_per_seq(read_topic(spark, topic, DB_CHANGES, files_per_batch)), "change_routing", root,
                       lambda batch, batch_id: route_batch(batch, batch_id, root, load_rules, load_edits), trigger)


def routed_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every routed row the stream wrote: facts and dimension changes."""
    parts = [spark.read.schema(ROUTED).parquet(ensure_folder(spark, f"{root}/{name}")) for name in ("facts", "dim_changes")]
    return parts[0].unionByName(parts[1]).select(*changes.ROUTED_COLUMNS)


def fact_rows(spark: SparkSession, root: str, sink_table: str) -> DataFrame:
    """The stored rows of one fact table."""
    return spark.read.schema(ROUTED).parquet(ensure_folder(spark, f"{root}/facts")).where(F.col("topic") == sink_table)


def fact_stream(spark: SparkSession, root: str, sink_table: str) -> DataFrame:
    """The routed rows of one fact table as a stream that reads only this table's files."""
    facts = spark.readStream.schema(ROUTED).parquet(ensure_folder(spark, f"{root}/facts"))
    return facts.where(F.col("topic") == sink_table)
