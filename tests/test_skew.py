"""Heavily skewed input: one book with a third of all lines and one pair repeated thousands of times.

All rows are made up for the test.  Results are compared with a plain Python replay of the
load rules, applied delivery by delivery.
"""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from shelfwise.operators import audit, quality, ratings
from shelfwise.plans.ratings_load import load_ratings
from shelfwise.schemas import FACT_RATINGS, RATING_DELIVERIES
from shelfwise.sources.warehouse import Warehouse
from tests.oracle import rows_of


def _lines():
    rng = random.Random(7)
    rows = []
    for delivery in (1, 2, 3):
        for _ in range(6000):
            book = 1 if rng.random() < 0.34 else rng.randint(2, 400)
            rating = rng.choice([1, 2, 3, 4, 5, 5, 4, 0, 6]) if rng.random() > 0.02 else None
            rows.append((rng.randint(1, 3000), book, rating, delivery))
        # one pair sent over and over, with changing ratings
        rows += [(42, 1, 1 + (i + delivery) % 5, delivery) for i in range(3000)]
    return rows


def _replay(stored, lines):
    fact = dict(stored)
    for delivery in sorted({d for *_, d in lines}):
        best = {}
        for u, b, r, d in lines:
            if d == delivery and u is not None and b is not None and r is not None and 1 <= r <= 5:
                best[(u, b)] = max(best.get((u, b), r), r)
        fact.update(best)
    return fact


@pytest.fixture(scope="module")
def skewed(spark):
    stored = {(u, 1): 3 for u in range(1, 1500)}
    stored.update({(u, b): 4 for u, b in [(5, 7), (6, 8), (42, 1)]})
    fact = spark.createDataFrame([(u, b, r) for (u, b), r in stored.items()], FACT_RATINGS)
    lines = _lines()
    return stored, fact, lines, spark.createDataFrame(lines, RATING_DELIVERIES)


def test_load_matches_replay(spark, work_dir, skewed):
    stored, fact, lines, df = skewed
    path = f"{work_dir}/seed"
    fact.write.parquet(path)
    wh = Warehouse(spark, work_dir, namespace="dwh_skew", seeds={"fact_rating": path},
                   fact_buckets=int(spark.conf.get("spark.sql.shuffle.partitions")))
    result = load_ratings(wh, df)
    expected = _replay(stored, lines)
    assert sorted(rows_of(result.fact)) == sorted((u, b, r) for (u, b), r in expected.items())
    assert rows_of(result.report)[-1][-1] == len(expected)


def test_reports_under_skew(spark, skewed):
    stored, fact, lines, df = skewed
    expected = _replay(stored, lines)
    loaded = spark.createDataFrame([(u, b, r) for (u, b), r in expected.items()], FACT_RATINGS)
    per_book = Counter(b for (_, b) in expected)
    got = {r["book_id"]: r["ratings_count"] for r in ratings.book_fact_stats(loaded).collect()}
    assert got == dict(per_book)
    top = quality.active_users_check(loaded, 3).collect()
    per_user = Counter(u for (u, _) in expected)
    assert [r["ratings_given"] for r in top] == sorted(per_user.values(), reverse=True)[:3]


def test_changes_match_replay(spark, skewed):
    stored, fact, lines, df = skewed
    state = dict(stored)
    changes = set()
    for delivery in (1, 2, 3):
        best = defaultdict(int)
        for u, b, r, d in lines:
            if d == delivery and None not in (u, b, r) and 1 <= r <= 5:
                best[(u, b)] = max(best[(u, b)], r)
        for pair, r in best.items():
            if pair in state and state[pair] != r:
                changes.add((delivery, pair[0], pair[1], state[pair], r))
            state[pair] = r
    got = set(rows_of(audit.rating_changes_by_delivery(fact, df)))
    assert got == changes
