"""The merge paths agree with a plain sequential replay on random small inputs."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from shelfwise.operators.cleaning import stage_rating_lines
from shelfwise.operators.merge import apply_rating_deliveries, dedupe_max, merge_rating_deliveries, upsert
from shelfwise.schemas import FACT_RATINGS, RATING_DELIVERIES

ids = st.integers(1, 4)
lines_strategy = st.lists(
    st.tuples(st.one_of(st.none(), ids), st.one_of(st.none(), ids),
              st.one_of(st.none(), st.integers(-1, 7)), st.integers(1, 3)),
    max_size=25)
fact_strategy = st.dictionaries(st.tuples(ids, ids), st.integers(1, 5), max_size=8)


def _replay(stored, lines):
    fact = dict(stored)
    for delivery in sorted({d for *_, d in lines}):
        best = {}
        for u, b, r, d in lines:
            if d == delivery and None not in (u, b, r) and 1 <= r <= 5:
                best[(u, b)] = max(best.get((u, b), r), r)
        fact.update(best)
    return sorted((u, b, r) for (u, b), r in fact.items())


@settings(max_examples=25, deadline=None)
@given(fact_strategy, lines_strategy)
def test_merges_equal_sequential_replay(spark, stored, lines):
    fact = spark.createDataFrame([(u, b, r) for (u, b), r in stored.items()], FACT_RATINGS)
    staged = stage_rating_lines(spark.createDataFrame(lines, RATING_DELIVERIES))
    expected = _replay(stored, lines)
    assert sorted(tuple(r) for r in apply_rating_deliveries(fact, staged).collect()) == expected
    assert sorted(tuple(r) for r in merge_rating_deliveries(fact, staged).collect()) == expected
    step = fact
    for delivery in sorted({d for *_, d in lines}):
        source = dedupe_max(staged.where(f"delivery = {delivery}").drop("delivery"))
        step = upsert(step, source)
    assert sorted(tuple(r) for r in step.collect()) == expected
