"""Operators on small hand-built rows, including odd ones, checked by brute force.

All rows here are made up for the tests.
"""

from __future__ import annotations

import json
import os
import random

import pytest
from pyspark.sql import functions as F

from tidemart.functions.tokens import tokens
from tidemart.operators import changes, journeys, keywords, logs, orders, reports, sales, visits
from tidemart.plans import queries
from tidemart.plans.layers import Layers
from tidemart.sources.tables import APP_LOG, TABLE_PROCESS


def _line(mid, ts, page=None, last=None, start=None, is_new="0", display=None):
    body = {"common": {"mid": mid, "is_new": is_new, "ar": "1", "ch": "web", "vc": "v1", "uid": None}, "ts": ts}
    if page is not None:
        body["page"] = {"page_id": page, "during_time": 100, **({"last_page_id": last} if last else {})}
    if start is not None:
        body["start"] = start
    if display is not None:
        body["display"] = display
    return json.dumps(body)


def _raw(spark, lines):
    return spark.createDataFrame([(i, line, None) for i, line in enumerate(lines)], APP_LOG)


def test_parse_rules_and_reject_reasons(spark):
    lines = [
        _line("m1", 1000, page="home"),
        _line("m1", 1000, page="home").replace("home", "ho%6De"),   # percent-encoded, decodes to home
        '{"common":{"mid":"m2","is_new":"0"},"ts":5,"page":{"page_id":"a+b"}}',   # '+' becomes a space
        '{"common":{"mid":"m2"},"ts":5,"x":"100%"}',               # stray '%': cannot be decoded
        '{"common":{"mid":"m2"},"ts":',                            # cut off
        "",                                                        # empty line
        "[1,2]",                                                   # JSON but not an object
        '{"common":{"is_new":"1"},"ts":7}',                        # no device
        '{"common":{"mid":"m3"},"ts":"late"}',                     # time is text
        _line("m4", 2000, start={"entry": "icon"}),
        _line("m4", 2001, page="home", start={}),                  # empty start object: a page log
    ]
    parsed = logs.parse_lines(_raw(spark, lines)).orderBy("seq").collect()
    reasons = [r["reason"] for r in parsed]
    assert reasons == [None, None, None, "decode", "parse", "parse", "parse", "no_mid", "no_ts", None, None]
    assert parsed[1]["page_id"] == "home" and parsed[2]["page_id"] == "a b"
    assert [r["kind"] for r in parsed if r["reason"] is None] == ["page", "page", "page", "start", "page"]


def test_launch_fields_come_from_a_start_object(spark):
    starts = [{"entry": "icon", "loading_time": 12, "open_ad_id": 3}, {"loading_time": 5}, {}, None, "icon"]
    parsed = logs.parse_lines(_raw(spark, [_line("m1", 1, start=s) for s in starts])).orderBy("seq").collect()
    assert [(r["kind"], r["entry"], r["loading_time"], r["open_ad_id"], r["open_ad_ms"]) for r in parsed] == [
        ("start", "icon", 12, 3, None), ("start", None, 5, None, None), *[("page", None, None, None, None)] * 3]


def test_copies_of_a_seq_count_once(spark):
    line = _line("m1", 1000, page="home")
    raw = spark.createDataFrame([(7, line, None), (7, line, None), (8, line, None)], APP_LOG)
    assert logs.parse_lines(raw).count() == 2


def test_new_flag_kept_only_on_first_claim_day(spark):
    day = 86_400_000
    lines = [_line("m1", 3 * day + 5, page="p", is_new="1"), _line("m1", 1 * day + 5, page="p", is_new="1"),
             _line("m1", 1 * day + 9, page="p", is_new="1"), _line("m1", 2 * day, page="p", is_new="0"),
             _line("m2", 2 * day, page="p", is_new=None)]
    parsed = logs.parse_lines(_raw(spark, lines))
    batch = {r["seq"]: r["is_new"] for r in logs.repair_new_flag(parsed).collect()}
    assert batch == {0: "0", 1: "1", 2: "1", 3: "0", 4: None}
    # In arrival order the first claim (seq 0, day 3) sets the device's first day.
    stream = {r["seq"]: r["is_new"] for r in logs.repair_new_flag(parsed, logs.first_claims_in_order(parsed)).collect()}
    assert stream == {0: "1", 1: "0", 2: "0", 3: "0", 4: None}


def _pages(spark, rows):
    """rows: (seq, mid, ts, last_page_id)."""
    df = spark.createDataFrame(rows, "seq long, mid string, ts long, last_page_id string")
    return df.select("seq", "mid", F.lit("v").alias("uid"), F.lit("v").alias("vc"), F.lit("c").alias("ch"),
                     F.lit("1").alias("ar"), F.lit("0").alias("is_new"), F.lit("home").alias("page_id"),
                     "last_page_id", F.lit(None).cast("string").alias("item"),
                     F.lit(None).cast("string").alias("item_type"), F.lit(10).cast("long").alias("during_time"),
                     "ts", F.timestamp_millis("ts").alias("event_time"))


def _brute_bounces(rows, within=10_000):
    out = set()
    for seq, mid, ts, last in rows:
        if last not in (None, ""):
            continue
        later = [r for r in rows if r[1] == mid and (r[2], r[0]) > (ts, seq)]
        nxt = min(later, key=lambda r: (r[2], r[0])) if later else None
        if nxt is None or nxt[2] - ts >= within:
            out.add(seq)
    return out


def test_bounces_match_brute_force_across_bucket_edges(spark):
    rnd = random.Random(7)
    rows, seq = [], 0
    for mid in ["a", "b", "hot"]:
        t = 9_990 if mid == "a" else 0
        for _ in range(60 if mid == "hot" else 15):
            t += rnd.choice([0, 1, 9_999, 10_000, 10_001, 3, 25_000])
            rows.append((seq, mid, t, rnd.choice([None, "", "home", None])))
            seq += 1
    got = {r["seq"] for r in visits.bounces(_pages(spark, rows)).collect()}
    assert got == _brute_bounces(rows)


def test_late_rows_match_brute_force(spark):
    rnd = random.Random(3)
    rows = [(s, "m", rnd.randint(0, 20_000), None) for s in range(200)]
    got = {r["seq"]: r["behind_ms"] for r in visits.late_rows(_pages(spark, rows), 1_000, chunk=37).collect()}
    want, newest = {}, None
    for s, _, ts, _ in rows:
        if newest is not None and newest - ts > 1_000:
            want[s] = newest - ts
        newest = ts if newest is None else max(newest, ts)
    assert got == want


def test_order_lines_join_headers_within_five_seconds_ends_included(spark):
    h = spark.createDataFrame([(1, 10, "2024-03-06 10:00:00")], "seq long, id long, t string") \
        .select("seq", "id", F.to_timestamp("t").alias("create_time"))
    for c in orders.HEADER_FIELDS:
        if c not in h.columns:
            h = h.withColumn(c, F.lit(None).cast("string"))
    lines = spark.createDataFrame([(2, 100, 10, "2024-03-06 10:00:05"), (3, 101, 10, "2024-03-06 09:59:55"),
                                   (4, 102, 10, "2024-03-06 10:00:06"), (5, 103, None, "2024-03-06 10:00:00")],
                                  "seq long, id long, order_id long, t string") \
        .select("seq", "id", "order_id", F.to_timestamp("t").alias("create_time"))
    for c in orders.LINE_FIELDS:
        lines = lines.withColumn(c, F.lit(None).cast("string"))
    got = sorted(r["detail_id"] for r in orders.order_wide(h, lines).collect())
    assert got == [100, 101]


def test_token_rule(spark):
    df = spark.createDataFrame([("Ｐｈｏｎｅ 手机-Case  5G,新款!",), ("",), (None,)], "s string")
    got = [r[0] for r in df.select(tokens(F.col("s"))).collect()]
    assert got[0] == ["ｐｈｏｎｅ", "手机", "case", "5g", "新款"]
    assert got[1] == [] and got[2] is None


def test_segmentation_takes_longest_word_first(spark):
    words = spark.createDataFrame([("手机",), ("手机壳",), ("新款",)], "word string")
    runs = spark.createDataFrame([("新款手机壳",), ("手机手",), ("无",)], "run string")
    got = {r["run"]: r["pieces"] for r in keywords.segment_runs(runs, words).collect()}
    assert got == {"新款手机壳": ["新款", "手机壳"], "手机手": ["手机", "手"], "无": ["无"]}


def test_ratio_rounds_half_up(spark):
    df = spark.createDataFrame([(1, 8), (1, 3), (2, 3), (0, 5)], "n long, d long")
    got = [r[0] for r in df.select(reports.ratio_half_up(F.col("n"), F.col("d"), 2)).collect()]
    assert got == [13, 33, 67, 0]


def test_late_rows_on_another_key_and_time(spark):
    df = spark.createDataFrame([(0, 5, 1000), (1, 6, 3000), (2, 7, 2999), (3, 8, 500)], "seq long, order_id long, t long")
    got = {r["seq"]: r["behind_ms"] for r in visits.late_rows(df, 0, key_col="order_id", time_col="t").collect()}
    assert got == {2: 1, 3: 2500}


def test_topic_values_are_json_rows(spark):
    from tidemart.sources.topics import to_topic_values
    df = spark.createDataFrame([(1, "a", None)], "id long, name string, note string")
    assert [json.loads(r["value"]) for r in to_topic_values(df).collect()] == [{"id": 1, "name": "a"}]


def test_dim_tables_created_once_with_key_first(spark, tmp_path):
    from tidemart.streaming.change_job import ensure_dim_tables
    rules = spark.createDataFrame(
        [("base_trademark", "insert", "HBase", "dim_base_trademark", "tm_name,id", None, None),
         ("sku_info", "insert", "hbase", "dim_sku_info", "id,sku_name", "id", None),
         ("order_info", "insert", "kafka", "dwd_order_info", None, None, None)],
        "source_table string, operate_type string, sink_type string, sink_table string, sink_columns string, "
        "sink_pk string, sink_extend string")
    root = str(tmp_path)
    ensure_dim_tables(spark, rules, root)
    ensure_dim_tables(spark, rules, root)
    assert spark.read.parquet(f"{root}/dims/dim_base_trademark").columns == ["id", "tm_name"]
    assert spark.read.parquet(f"{root}/dims/dim_sku_info").count() == 0


def test_scale_conf_sizes_partitions_from_input():
    from tidemart.session import scale_conf
    assert scale_conf(10 << 20)["spark.sql.shuffle.partitions"] == "200"
    assert scale_conf(100 * (1 << 40))["spark.sql.shuffle.partitions"] == str(100 * 4 * 1024)


def test_a_message_must_be_one_json_object(spark):
    good = _line("m1", 1000, page="home")
    lines = [good, f"{good} {good}", f"{good},{good}", f"{good}xyz", f"{good}}}", f"{good}]", f"[{good}]", "5"]
    got = {r.seq: r.reason for r in logs.parse_lines(_raw(spark, lines)).collect()}
    assert got[0] is None and all(got[i] == "parse" for i in range(1, len(lines)))


def test_summaries_read_only_their_own_feed(spark, data_root, tmp_path):
    for name in os.listdir(f"{data_root}/sf0.001"):
        for folder, absent in (("orders", "app_log.parquet"), ("visits", "db_changes.parquet")):
            os.makedirs(tmp_path / folder, exist_ok=True)
            if name != absent:
                os.symlink(f"{data_root}/sf0.001/{name}", tmp_path / folder / name)
    assert queries.province_stats(spark, str(tmp_path / "orders")).count() > 0
    assert queries.visitor_stats(spark, str(tmp_path / "visits")).count() > 0


def test_freight_shares_add_up_and_the_last_line_gets_the_rest(spark):
    heads = spark.createDataFrame([(1, 1, "10.00"), (2, 2, "5.00"), (3, 3, None)], "seq long, id long, fee string") \
        .select("seq", "id", F.col("fee").cast("decimal(16,2)").alias("feight_fee"))
    rows = [(4, 11, 1, 1.0), (5, 12, 1, 1.0), (6, 13, 1, 9.0), (7, 13, 1, 1.0), (8, 21, 2, None), (9, 22, 2, 0.0),
            (10, 31, 3, 1.0), (11, 41, None, 1.0), (12, 51, 99, 1.0)]
    lines = spark.createDataFrame(rows, "seq long, id long, order_id long, price double").select(
        "seq", "id", "order_id", F.lit(7).cast("long").alias("sku_id"), F.lit(1).cast("long").alias("sku_num"),
        F.col("price").cast("decimal(16,2)").alias("order_price"), F.lit(2).cast("decimal(16,2)").alias("split_total_amount"))
    got = {r.detail_id: r.split_feight_fee and float(r.split_feight_fee) for r in sales.split_freight(heads, lines).collect()}
    assert got == {11: 3.33, 12: 3.33, 13: 3.34, 21: 0, 22: 5.0, 31: None, 41: None, 51: None}


def test_pairs_of_skus_and_their_lift(spark):
    baskets = [(1, 1), (1, 2), (1, 2), (2, 1), (2, 2), (2, 3), (3, 3), (None, 1), (4, None)]
    got = {tuple(r) for r in sales.bought_together(spark.createDataFrame(baskets, "order_id long, sku_id long")).collect()}
    assert got == {(1, 2, 2, 2, 2, 1.5), (1, 3, 1, 2, 2, 0.75), (2, 3, 1, 2, 2, 0.75)}


def test_visits_go_on_over_slices_and_days(spark):
    """Random pages of few devices, some silent for hours inside a visit, against a plain loop."""
    rng = random.Random(3)
    rows = [(i, rng.choice("ab"), rng.choice([None, "", "home", "home", "home"]), rng.choice([5, 60_000, 90_000_000]) *
             rng.randrange(4)) for i in range(300)]
    want, current = {}, {}
    for seq, mid, last, _ in sorted(rows, key=lambda r: (r[3], r[0])):
        current[mid] = seq if not last else current.get(mid, seq)
        want[seq] = current[mid]
    got = journeys.with_visits(spark.createDataFrame(rows, "seq long, mid string, last_page_id string, ts long"))
    assert {r.seq: r.visit_seq for r in got.collect()} == want


def test_routing_without_rules_is_an_error(spark, data_root, tmp_path):
    from tidemart.operators.changes import EmptyRules
    from tidemart.plans import queries
    from tidemart.sources.tables import read_table

    for name in ("db_changes", "table_process"):
        read_table(spark, f"{data_root}/sf0.001", name).limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    with pytest.raises(EmptyRules):
        queries.change_routing(spark, str(tmp_path))


def test_a_change_payload_is_read_once_however_often_it_is_used(spark):
    raw = spark.createDataFrame([(1, '{"table":"t","type":"insert","ts":1,"data":{"id":1,"a":2,"b":3}}')], "seq long, value string")
    valid = changes.valid_changes(changes.parse_changes(raw))
    assert valid.first()["data"] == {"id": "1", "a": "2", "b": "3"}
    assert valid._jdf.queryExecution().optimizedPlan().toString().count("MapType(StringType,StringType,true)") == 1


def test_shared_logs_are_parsed_once(spark):
    lines = [_line("m1", day * 86_400_000, page="home", is_new="1") for day in (1, 2)] + ["{"]
    L = Layers(spark, "", {"app_log": _raw(spark, lines)})
    L.share("logs")
    for found in (L.parsed_logs, L.logs, L.page_logs):
        assert "parse_json" not in found._jdf.queryExecution().optimizedPlan().toString()
    assert {(r.seq, r.is_new) for r in L.logs.collect()} == {(0, "1"), (1, "0")}
    assert {(r.seq, r.line) for r in L.parsed_logs.collect()} == {(0, None), (1, None), (2, "{")}


def test_the_columns_of_a_rule_are_split_once_for_the_rule(spark):
    valid = spark.createDataFrame([(1, "t", "insert", {"id": "1", "a": "2", "b": "3"}), (2, "u", "insert", {"id": "4", "b": "5"})],
                                  "seq long, table string, op string, data map<string,string>")
    rules = spark.createDataFrame([("t", "insert", "hbase", "dim_t", "id,a", None, None), ("u", "insert", "kafka", "dwd_u", "", None, None)], TABLE_PROCESS)
    routed = changes.route_changes(valid, rules)
    filters = [step for step in routed._jdf.queryExecution().optimizedPlan().toString().splitlines() if "map_filter" in step]
    assert filters and not any("split(" in step for step in filters)
    assert {r.seq: r.data for r in routed.collect()} == {1: {"id": "1", "a": "2"}, 2: {"id": "4", "b": "5"}}
