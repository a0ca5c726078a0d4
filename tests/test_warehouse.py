"""The stored warehouse: layers equal the queries, retries replace, reports read the stored days."""

from __future__ import annotations

import json

import pytest

from tidemart.plans import queries as q
from tidemart.plans import warehouse as wh
from tidemart.session import run_dir

from ._compare import as_bag, bag_diff


@pytest.fixture(scope="module")
def small(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def stored(spark, small):
    return wh.backfill(spark, small, run_dir(spark, "test_warehouse"))


@pytest.mark.parametrize("table,query", [("dws_visitor_stats", "visitor_stats"), ("dws_product_stats", "product_stats"),
                                         ("dwm_order_wide", "order_wide"), ("dws_keyword_stats", "keyword_stats")])
def test_stored_layer_equals_query(spark, small, stored, table, query):
    got = stored.read(table).drop("dt").select(*getattr(q, query)(spark, small).columns).collect()
    want = getattr(q, query)(spark, small).collect()
    assert as_bag(got) == as_bag(want), bag_diff(got, want)


def test_dashboard_matches_reports(spark, small, stored):
    rows = wh.dashboard(stored).collect()
    brands = [json.loads(r["row"]) for r in rows if r["report"] == "top_brands"]
    want = [r.asDict() for r in q.top_brands(spark, small).orderBy("rank").collect()]
    assert [b["tm_id"] for b in sorted(brands, key=lambda b: b["rank"])] == [w["tm_id"] for w in want]
    assert len([r for r in rows if r["report"] == "hourly_traffic_filled"]) == 24


def test_retried_day_replaces_its_partition(spark, small):
    got = wh.summary_replay_idempotence(spark, small).collect()
    want = q.visitor_stats(spark, small).collect()
    assert as_bag(got) == as_bag(want), bag_diff(got, want)


def test_parsed_changes_are_stored_with_the_text_of_rejects_only(spark, small, stored):
    parsed = stored.read("ods_parsed_changes")
    assert parsed.where("(reason is null) = (value is null)").count() == parsed.count() > 0
    assert as_bag(stored.read("ods_change_rejects").collect()) == as_bag(q.change_rejects(spark, small).collect())
