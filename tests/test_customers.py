"""Customers' searches, lookups by time, grades and the odds of payment on small rows, all made up for the tests."""

from __future__ import annotations

import math
import random
from collections import Counter
from datetime import datetime, timezone

import pytest

from tidemart.operators import customers, journeys, nearest, offers
from tidemart.plans.layers import Layers

PAGES = ("seq long, mid string, page_id string, last_page_id string, item string, item_type string, ts long, ch string, vc string, "
         "during_time long")


def _pages(spark, visits):
    """Page logs of ``visits``: (device, start in ms, [(page, item), ...]), numbered from 1 and ten seconds apart."""
    rows, seq = [], 0
    for mid, start, pages in visits:
        before = None
        for n, (page, item) in enumerate(pages):
            seq += 1
            rows.append((seq, mid, page, before, item, None, start + 10_000 * n, "web", "v1", 1000))
            before = page or "none"
    return spark.createDataFrame(rows, PAGES)


def test_search_outcomes(spark):
    visits = [
        ("a", 0, [("home", None), ("good_list", "Red mug"), ("good_detail", "1"), ("good_list", "mug mug")]),
        ("a", 90_000, [("good_list", "red"), ("cart", None), ("good_list", None), ("good_detail", "1")]),
        ("b", 5, [("good_list", "--"), ("good_detail", "2"), ("good_list", "tea"), (None, None), ("good_detail", "3"), ("cart", None)]),
        ("b", 600_000, [("good_detail", "2")]),
    ]
    got = {r.keyword: tuple(r)[1:] for r in journeys.search_outcomes(_pages(spark, visits)).collect()}
    assert got == {"red": (2, 1, 1, 0, 0.5), "mug": (2, 1, 0, 1, 0.5), "tea": (1, 1, 1, 0, 1.0)}


@pytest.mark.parametrize("slice_size", [7, 1000])
def test_last_at_equals_brute_force(spark, slice_size):
    rng = random.Random(3)
    points = {(rng.choice("ab"), rng.randrange(-50, 50)): n for n in range(40)}
    rows = [(n, rng.choice(["a", "b", "c", None]), rng.choice([None, *range(-60, 60)])) for n in range(200)]
    found = nearest.last_at(spark.createDataFrame(rows, "id int, k string, at long"),
                            spark.createDataFrame([(k, at, v) for (k, at), v in points.items()], "k string, at long, v int"),
                            ["k"], "at", "v", slice_size)

    def known(k, at):
        return max(((t, v) for (key, t), v in points.items() if at is not None and key == k and t <= at), default=(0, None))[1]

    assert {r.id: r.v for r in found.collect()} == {n: known(k, at) for n, k, at in rows}


@pytest.mark.parametrize("bins", [2, 200])
@pytest.mark.parametrize("values", [[10, 20, 20, 40, 50], [7], [3] * 9, [1] * 50 + list(range(100)), []])
def test_grades_hold_equal_shares(spark, values, bins):
    limits = customers.grade_limits(spark.createDataFrame([(v,) for v in values], "v long"), "v", bins=bins)
    want = [1 + 5 * sum(w < v for w in values) // len(values) for v in values]
    assert [1 + sum(v > x for x in limits) for v in values] == want


def test_later_pages_change_no_odds(spark):
    """A search is followed by a payment in most visits; what new visits do after three pages must not matter."""
    rng = random.Random(1)
    border = int(offers.LEARN_UNTIL.timestamp() * 1000)

    def visit(n, start, later=None):
        keen = n % 2 == 0
        pays = rng.random() < (0.9 if keen else 0.1) if later is None else later
        opening = [("home", None), ("good_list" if keen else "mine", None), ("good_detail", None)]
        return f"d{n}", start + n, opening + [("payment" if pays else "home", None)]

    past = [visit(n, border - 10_000_000) for n in range(200)]
    odds = [offers.payment_odds(_pages(spark, past + [visit(n, border, later) for n in range(6)])) for later in (False, True)]
    one, two = ({r.visit_seq: r.odds for r in found.collect()} for found in odds)
    assert one == two and len(one) == 6
    assert sorted(p > 0.6 for p in one.values()) == [False] * 3 + [True] * 3
    alike = offers.payment_odds(_pages(spark, [visit(0, border - 10_000_000, False), visit(1, border)]))
    assert [r.odds for r in alike.collect()] == [pytest.approx(1 / 3)]
    assert [r.odds for r in offers.payment_odds(_pages(spark, [visit(1, border)])).collect()] == [None]
    short = [("x", border, [("home", None)] * 2), ("y", border, [("home", None), ("payment", None), ("home", None)])]
    assert offers.payment_odds(_pages(spark, short)).isEmpty()


def test_odds_tell_more_than_the_share_of_payments(spark, data_root):
    pages = Layers(spark, f"{data_root}/sf0.1").page_logs.checkpoint()
    visits = offers.opening_pages(pages)
    border = int(datetime(2024, 3, 9, tzinfo=timezone.utc).timestamp() * 1000)
    seen = Counter((r.started < border, r.paid) for r in visits.select("started", "paid").collect())
    share = seen[True, 1.0] / (seen[True, 1.0] + seen[True, 0.0])
    new = visits.select("visit_seq", "paid").join(offers.payment_odds(pages), "visit_seq").collect()
    assert len(new) > 1000 and len(new) == seen[False, 1.0] + seen[False, 0.0]

    def loss(odds, paid):
        return -math.log(odds if paid else 1 - odds)

    plain, learned = sum(loss(share, r.paid) for r in new), sum(loss(r.odds, r.paid) for r in new)
    assert learned < 0.95 * plain, (learned, plain, len(new))
