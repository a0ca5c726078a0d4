"""The stream jobs against the batch jobs over the same small tables, in micro-batches of several sizes."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import Decimal, InvalidOperation

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from tidemart.operators import changes, dimensions
from tidemart.plans import queries as q
from tidemart.plans import stream_queries as sq
from tidemart.session import run_dir
from tidemart.sources import topics
from tidemart.sources.tables import DIM_COLUMNS, SCHEMAS, read_table
from tidemart.sources.topics import replay_as_topic
from tidemart.streaming import change_job, log_job
from tidemart.streaming.runner import write_batch

from ._compare import as_bag, bag_diff


@pytest.fixture(scope="module")
def small(data_root):
    return f"{data_root}/sf0.001"


def same(got, want):
    got, want = got.collect(), want.select(*got.columns).collect()
    assert as_bag(got) == as_bag(want), bag_diff(got, want)
    assert got


@pytest.mark.parametrize("stream,batch", [
    ("stream_change_routing", "change_routing"), ("stream_bounces", "bounces"), ("stream_order_wide", "order_wide"),
    ("stream_payment_wide", "payment_wide"), ("stream_keyword_stats", "keyword_stats")])
def test_streams_equal_the_batch_jobs(spark, small, stream, batch):
    got, want = getattr(sq, stream)(spark, small), getattr(q, batch)(spark, small)
    if batch == "keyword_stats":  # the stream may give a product's keyword in several rows
        got, want = (df.groupBy("keyword", "source", "stt").agg(F.sum("ct")) for df in (got, want))
    same(got, want)


def number(text):
    try:
        return Decimal(text)
    except (InvalidOperation, TypeError):
        return text


def versions_by_hand(landed, changes):
    """Every version, folded change by change; numbers compare as such."""
    found, now, count = {}, {}, defaultdict(int)
    for name, df in landed.items():
        for r in df.collect():
            key = name, r[0]
            now[key], count[key] = [None, r.asDict()], 1
    for c in sorted(changes, key=lambda c: c.seq):
        key = c.sink_table, c.key
        old = now.get(key)
        if c.op != "delete":
            new = {**(old[1] if old else {}), **c.data}
            if old and {k: number(v) for k, v in new.items()} == {k: number(v) for k, v in old[1].items()}:
                continue
        elif not old:
            continue
        if old:
            found[(*key, count[key])] = old[0], c.seq, {k: number(v) for k, v in old[1].items()}
            del now[key]
        if c.op != "delete":
            now[key], count[key] = [c.seq, new], count[key] + 1
    return found | {(*key, count[key]): (since, None, {k: number(v) for k, v in row.items()}) for key, (since, row) in now.items()}


def route_by_hand(base, spark):
    """Dimension changes, each routed by the rule in force when it was received."""
    rules, out = defaultdict(set), []
    for r in read_table(spark, base, "table_process").collect():
        rules[r.source_table, r.operate_type].add((r.sink_type, r.sink_table, r.sink_columns, r.sink_pk))
    edits = sorted(read_table(spark, base, "table_process_changes").collect(), key=lambda e: e.change_time)
    parsed = changes.valid_changes(changes.parse_changes(read_table(spark, base, "db_changes")))
    for c in sorted(parsed.collect(), key=lambda c: c.recv_time):
        while edits and edits[0].change_time <= c.recv_time:
            e = edits.pop(0)
            if e.action in ("set", "remove"):
                usable = e.action == "set" and e.sink_type and e.sink_table
                rules[e.source_table, e.operate_type] = {(e.sink_type, e.sink_table, e.sink_columns, e.sink_pk)} if usable else set()
        found = rules[c.table, c.op]
        if len(found) == 1 and (rule := next(iter(found)))[0].upper() == "HBASE":
            data = {k: v for k, v in c.data.items() if not rule[2] or k in rule[2].split(",")}
            if data.get(rule[3] or "id") is not None:
                out.append(Row(sink_table=rule[1], key=data[rule[3] or "id"], seq=c.seq, op=c.op, data=data))
    return out


def test_dimensions_follow_edited_rules(spark, data_root):
    base = f"{data_root}/odd"
    landed = {name: read_table(spark, base, name) for name in DIM_COLUMNS}
    made = route_by_hand(base, spark)
    want = {key[:2]: row for key, (_, until, row) in versions_by_hand(landed, made).items() if until is None}
    got = {(r.sink_table, r.id): r.row for r in sq.evolving_dimensions(spark, base).collect()}
    assert {key: {k: number(v) for k, v in row.items() if v is not None} for key, row in got.items()} == {
        key: {k: v for k, v in row.items() if v is not None} for key, row in want.items()}
    columns = defaultdict(set)
    for table in ("table_process", "table_process_changes"):
        for r in read_table(spark, base, table).where("upper(sink_type) = 'HBASE'").collect():
            columns[r.sink_table] |= set((r.sink_columns or "").split(",")) - {""}
    for c in made:
        columns[c.sink_table] |= set(c.data) if c.op != "delete" else set()
    assert all(set(row) == columns[table] | set(DIM_COLUMNS.get(table, ())) for (table, _), row in got.items())
    assert {"dim_user_info"} <= {table for table, _ in got}


def test_lines_keep_the_price_they_were_sold_at(spark, small):
    got = {r.seq: r for r in sq.order_lines_as_sold(spark, small).collect()}
    lines = q.typed_order_lines(spark, small).collect()
    landed = {name: read_table(spark, small, name) for name in DIM_COLUMNS}
    versions = versions_by_hand(landed, dimensions.dim_changes(q.change_routing(spark, small)).collect())

    def at(table, key, seq):
        return next((row for (t, i, _), (since, until, row) in versions.items() if t == table and i == str(key)
                     and (since or -1) < seq and (until is None or until > seq)), {})

    assert len(got) == len(lines)
    for line in lines:
        sku = at("dim_sku_info", line.sku_id, line.seq)
        brand = at("dim_base_trademark", sku.get("tm_id"), line.seq)
        assert (got[line.seq].list_price, got[line.seq].tm_name) == (sku.get("price"), brand.get("tm_name"))


def test_change_stream_refuses_empty_rules(spark, small):
    root = run_dir(spark, "test_empty_rules")
    replay_as_topic(read_table(spark, small, "db_changes"), f"{root}/topic", 2)
    empty = read_table(spark, small, "table_process").limit(0)
    with pytest.raises(Exception, match="rule table is empty"):
        change_job.run_change_job(spark, f"{root}/topic", root, lambda: empty, {name: read_table(spark, small, name) for name in DIM_COLUMNS})


def test_stream_visits_one_per_device_and_day(spark, small):
    got = sq.stream_unique_visits(spark, small)
    assert got.groupBy("mid", "day").count().where("count > 1").count() == 0
    keys = as_bag(got.select("mid", "day").collect())
    want = as_bag(q.unique_visits(spark, small).select("mid", "day").collect())
    assert keys == want


def test_change_stream_routes_each_batch_by_the_rules_of_that_time(spark, small):
    root = run_dir(spark, "test_rule_change")
    replay_as_topic(read_table(spark, small, "db_changes"), f"{root}/topic", 4)
    full = read_table(spark, small, "table_process")
    # Made-up rule change for the test: the cart rule is withdrawn after the first micro-batch.
    without_carts = full.where(F.col("source_table") != "cart_info")
    calls = []

    def load_rules():
        calls.append(1)
        return full if len(calls) <= 2 else without_carts   # table creation, then batch 0

    landed = {name: read_table(spark, small, name) for name in DIM_COLUMNS}
    change_job.run_change_job(spark, f"{root}/topic", root, load_rules, landed, files_per_batch=1)
    facts = spark.read.parquet(f"{root}/facts")
    carts = facts.where(F.col("sink_table") == "dwd_cart_info")
    assert carts.count() > 0
    assert {r["batch_id"] for r in carts.select("batch_id").distinct().collect()} == {0}
    assert facts.where((F.col("batch_id") > 0) & (F.col("sink_table") == "dwd_order_info")).count() > 0


def test_a_copy_in_a_later_batch_counts_once(spark, small):
    root = run_dir(spark, "test_copies")
    raw = read_table(spark, small, "app_log")
    copied = raw.where("seq % 5 = 0")  # deliberately sent a second time, for the test
    for rows in (raw, copied):
        replay_as_topic(rows, f"{root}/topic", files=1)
    log_job.run_log_job(spark, f"{root}/topic", root, files_per_batch=1)
    got = log_job.output(spark, root, "clean_logs")
    assert got.count() == got.select("seq").distinct().count() == q.log_cleaning(spark, small).count()


def test_a_batch_written_again_is_not_seen_twice(spark):
    path = run_dir(spark, "test_written_again")
    rows = spark.range(1000).withColumnRenamed("id", "seq").repartition(4)
    for _ in range(2):
        write_batch(rows, path, 0)
    write_batch(rows.withColumn("seq", F.col("seq") + 1000), path, 1)
    found = spark.read.parquet(path)
    assert found.count() == found.select("seq").distinct().count() == 2000


def test_files_follow_the_topic_order(spark, tmp_path):
    replay_as_topic(spark.range(5000).withColumnRenamed("id", "seq").repartition(7), str(tmp_path), files=5)
    files = sorted(tmp_path.glob("part-*"), key=lambda f: f.stat().st_mtime_ns)
    ranges = [tuple(spark.read.parquet(str(f)).agg(F.min("seq"), F.max("seq")).first()) for f in files]
    assert len(ranges) > 1 and ranges == sorted(ranges)
    assert all(a[1] < b[0] for a, b in zip(ranges, ranges[1:], strict=False))


def test_no_task_lands_more_than_a_file_holds(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(topics, "ROWS_PER_FILE", 1000)
    rows = spark.range(8000).withColumnRenamed("id", "seq").repartition(7)
    assert replay_as_topic(rows, str(tmp_path), files=2) == 8
    sizes = [spark.read.parquet(str(f)).count() for f in tmp_path.glob("part-*")]
    assert sum(sizes) == 8000 and max(sizes) < 2000


def test_dimension_tables_that_only_the_rules_name_are_kept(spark, small):
    landed = {name: read_table(spark, small, name) for name in DIM_COLUMNS}
    new = spark.createDataFrame([("dim_activity_info", "1", 5, "insert", {"id": "1", "activity_name": "made-up sale"})],
                                "sink_table string, key string, seq long, op string, data map<string,string>")
    rows = dimensions.snapshot_by_table(landed, new)
    assert rows.where("sink_table = 'dim_activity_info'").collect()[0]["row"]["activity_name"] == "made-up sale"
    assert rows.where("sink_table = 'dim_base_province'").count() == landed["dim_base_province"].count()


def test_dimension_tables_are_created_once_with_the_columns_of_all_rules(spark, tmp_path):
    # Made-up rules: two sources fill one table, with a name listed twice, an empty one and two that differ in case.
    rules = spark.createDataFrame(
        [("a", "insert", "hbase", "dim_x", "id,name,name,", "id", None), ("b", "insert", "hbase", "dim_x", "Name, note", "code", None)],
        SCHEMAS["table_process"])
    stored = change_job.ensure_dim_tables(spark, rules, str(tmp_path))
    assert stored["dim_x"].names == ["code", "id", " note", "Name", "name"]
    assert spark.read.schema("id string").parquet(f"{tmp_path}/dims/dim_x").count() == 0
    more = rules.withColumn("sink_columns", F.lit("id,other"))
    assert change_job.ensure_dim_tables(spark, more, str(tmp_path)) == stored
