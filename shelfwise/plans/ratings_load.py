"""The ratings load: clean, stage, merge, validate and publish deliveries.

For every delivery not yet published, in ascending order:

1. write its valid lines to a new, empty staging table;
2. merge them into the current fact: each pair takes the delivery's highest
   rating, replacing a stored rating even when lower.  When the current fact
   is bucketed on the pair, the merge joins it with the deliveries' per-pair
   aggregate and only the staged lines are shuffled; otherwise it is one hash
   aggregation over fact and lines;
3. write the result as a new table, check NOT NULL, rating 1..5 and the unique
   key, and publish it with the numbers of the deliveries it holds.

Several deliveries can share one publication (``deliveries_per_commit``): the
merge is one aggregation whatever the number of deliveries.

A stop at any point leaves the last published fact current; running the load
again on the same inputs continues with the first delivery not yet published,
so the final fact equals an uninterrupted run.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.audit import ratings_load_report
from shelfwise.operators.cleaning import RATING_COLUMNS, RATING_MAX, RATING_MIN, stage_rating_lines
from shelfwise.operators.merge import apply_rating_deliveries, merge_rating_deliveries
from shelfwise.schemas import FACT_KEY
from shelfwise.sources.warehouse import Warehouse

# Called as hook(step, delivery) after "staged" and after "published"; used to
# stop a load at a chosen point.
StepHook = Callable[[str, int], None]


class OutOfOrderDelivery(RuntimeError):
    """A delivery older than one already published cannot be applied in order."""


@dataclass
class RatingsLoad:
    """Result of a ratings load: the published fact and the per-delivery report."""
    fact: DataFrame
    report: DataFrame


def pending_deliveries(lines: DataFrame, published: list[int]) -> list[int]:
    """Delivery numbers in ``lines`` not yet published, ascending (one row per delivery)."""
    present = sorted(int(r[0]) for r in lines.select("delivery").distinct().collect())
    done = set(published)
    last = max(done) if done else None
    pending = [d for d in present if d not in done]
    late = [d for d in pending if last is not None and d < last]
    if late:
        raise OutOfOrderDelivery(f"deliveries {late} arrived after delivery {last} was published")
    return pending


def _chunks(items: list[int], size: int | None) -> list[list[int]]:
    if not size:
        return [items] if items else []
    return [items[i:i + size] for i in range(0, len(items), size)]


def load_ratings(warehouse: Warehouse, lines: DataFrame, hook: StepHook | None = None,
                 deliveries_per_commit: int | None = 1) -> RatingsLoad:
    """Load every pending ratings delivery in ``lines`` into the warehouse's fact.

    ``deliveries_per_commit`` sets how many deliveries are published together: 1
    publishes after every delivery; None merges every pending delivery at once,
    which rewrites the fact once instead of once per delivery when catching up
    on a backlog.  The result is the same either way.
    """
    warehouse.create()
    before = warehouse.current("fact_rating")
    pending = pending_deliveries(lines, warehouse.published_deliveries("fact_rating"))
    for chunk in _chunks(pending, deliveries_per_commit):
        own = F.col("delivery").between(chunk[0], chunk[-1])
        staged = warehouse.stage("ratings_stg", stage_rating_lines(lines.where(own)))
        if hook:
            for delivery in chunk:
                hook("staged", delivery)
        # A bucketed fact stays in its buckets and only the staged lines are shuffled.
        merge = merge_rating_deliveries if warehouse.is_bucketed("fact_rating") else apply_rating_deliveries
        warehouse.publish(
            "fact_rating", merge(warehouse.current("fact_rating"), staged, parts=warehouse.buckets.get("fact_rating")), chunk, key=FACT_KEY, not_null=RATING_COLUMNS,
            checks={"rating_between_1_and_5": F.col("rating").between(RATING_MIN, RATING_MAX)})
        if hook:
            for delivery in chunk:
                hook("published", delivery)
    loaded = F.col("delivery").between(pending[0], pending[-1]) if pending else F.lit(False)
    return RatingsLoad(fact=warehouse.current("fact_rating"), report=ratings_load_report(before, lines.where(loaded)))
