"""Merges: collapsing repeated pairs and the two upserts of the warehouse.

Ratings: within one delivery the highest rating of a pair wins; across
deliveries the later delivery wins, even when lower.  Applying a sequence of
deliveries to a fact is therefore one aggregation: for each pair keep the
entry with the largest (delivery, rating), where the stored fact comes before
every delivery.  That needs a single shuffle by pair.

Books: only ``source_book_id`` of a known book changes (a NULL overwrites);
new books are inserted whole; nothing is deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.schemas import DIM_BOOK_COLUMNS, FACT_KEY

# The stored fact as a delivery number: below every 32-bit integer.
STORED = -(1 << 31) - 1


# More rows than this are dealt by pair before they are aggregated, about so many to a task.
ROWS_A_TASK = 2_000_000


def dealt_by_pair(rows: DataFrame, parts: int | None = None) -> DataFrame:
    """``rows`` with equal pairs of user and book in one partition, of which there are more the more rows there are.

    Nearly all pairs differ, so aggregating them where they are read would save no
    shuffle, but hold all pairs of a file in memory.  Few rows stay where they are.
    ``parts`` sets the number of partitions, such as the buckets of a table to write.
    """
    n = rows.count()
    if n <= ROWS_A_TASK:
        return rows
    return rows.repartition(parts or max(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), n // ROWS_A_TASK), *FACT_KEY)


def dedupe_max(df: DataFrame, keys=FACT_KEY, value: str = "rating") -> DataFrame:
    """One row per key with the highest ``value``."""
    return df.groupBy(*keys).agg(F.max(value).alias(value))


def upsert(target: DataFrame, source: DataFrame, keys=FACT_KEY) -> DataFrame:
    """Rows of ``source`` replace target rows with the same key; other target rows stay.

    ``source`` must hold one row per key.
    """
    kept = target.join(source.select(*keys), list(keys), "left_anti")
    return kept.unionByName(source.select(*target.columns))


# A rating is a smallint; packing it into the low 16 bits below the delivery
# number gives one long whose maximum is the latest delivery's highest rating.
_RATING_BITS = 16
_RATING_OFFSET = 1 << (_RATING_BITS - 1)


def _pack(delivery, rating):
    return (delivery.cast("long") * (1 << _RATING_BITS)) + (rating.cast("long") + _RATING_OFFSET)


def _unpack_rating(code):
    return (F.pmod(code, F.lit(1 << _RATING_BITS)) - _RATING_OFFSET).cast("smallint")


def apply_rating_deliveries(fact: DataFrame, staged: DataFrame, value: str = "rating",
                            track: list[int] | None = None, parts: int | None = None,
                            without: int | None = None) -> DataFrame:
    """The fact after applying staged deliveries in ascending order.

    ``staged`` holds valid lines with ``delivery, user_id, book_id, rating``;
    any delivery number will do.  Equal to deduplicating each delivery
    to its highest rating per pair and upserting the deliveries one by one.
    The (delivery, rating) pair is packed into one long so that the merge is
    a plain ``max`` hash aggregation.  ``parts`` is passed to ``dealt_by_pair``.

    With ``track``, extra columns describe each pair's history for reports:
    ``_stored`` tells whether the pair was in the fact, ``_first`` is the
    first delivery holding the pair (``STORED`` for the stored fact) and ``_in_<d>``
    tells whether delivery ``d`` touched it.

    With ``without``, ``restored_rating`` is what the pair would have had without that
    delivery, NULL for a pair that no other delivery nor the fact holds.
    """
    entries = (fact.select(F.lit(STORED).alias("_delivery"), *FACT_KEY, F.col(value).alias("_value"))
               .unionByName(staged.select(F.col("delivery").alias("_delivery"), *FACT_KEY,
                                          F.col(value).alias("_value"))))
    entries = dealt_by_pair(entries.select(*FACT_KEY, "_delivery", _pack(F.col("_delivery"), F.col("_value")).alias("_code")), parts)
    aggs = [F.max("_code").alias("_code")]
    if track:
        aggs.append(F.max(F.col("_delivery") == STORED).alias("_stored"))
        aggs.append(F.min("_delivery").alias("_first"))
        aggs += [F.max(F.col("_delivery") == d).alias(f"_in_{d}") for d in track]
    if without is not None:
        aggs.append(F.max(F.when(F.col("_delivery") != without, F.col("_code"))).alias("_rest"))
    latest = entries.groupBy(*FACT_KEY).agg(*aggs)
    out = [*FACT_KEY, _unpack_rating(F.col("_code")).alias(value)]
    if without is not None:
        out.append(_unpack_rating(F.col("_rest")).alias("restored_rating"))
    if track:
        out += ["_stored", "_first"] + [f"_in_{d}" for d in track]
    return latest.select(*out)


def merge_rating_deliveries(fact: DataFrame, staged: DataFrame, track: list[int] | None = None,
                            value: str = "rating", parts: int | None = None) -> DataFrame:
    """The fact after applying staged deliveries, as a join of the fact with the deliveries' pairs.

    Gives the same rows as ``apply_rating_deliveries``, but only the staged
    lines are aggregated and shuffled: when ``fact`` is a table bucketed on
    (user_id, book_id), Spark joins it bucket by bucket without moving it.
    ``fact`` must hold one row per pair.  With ``track``, the columns
    ``_stored`` (the pair was in the fact), ``_first`` (first delivery holding
    it) and ``_in_<d>`` (delivery ``d`` touched it) come along for reports.
    """
    aggs = [F.max(_pack(F.col("delivery"), F.col(value))).alias("_code"), F.min("delivery").alias("_first")]
    aggs += [F.max(F.col("delivery") == d).alias(f"_in_{d}") for d in (track or [])]
    pairs = dealt_by_pair(staged, parts).groupBy(*FACT_KEY).agg(*aggs)
    stored = fact.select(*FACT_KEY, F.col(value).alias("_stored_value"), F.lit(True).alias("_stored"))
    joined = stored.join(pairs, list(FACT_KEY), "full_outer")
    rating = F.when(F.col("_code").isNotNull(), _unpack_rating(F.col("_code"))).otherwise(F.col("_stored_value"))
    out = [*FACT_KEY, rating.cast("smallint").alias(value)]
    if track:
        out += [F.coalesce(F.col("_stored"), F.lit(False)).alias("_stored"), "_first"]
        out += [F.coalesce(F.col(f"_in_{d}"), F.lit(False)).alias(f"_in_{d}") for d in track]
    return joined.select(*out)


def rating_history(fact: DataFrame, staged: DataFrame) -> DataFrame:
    """Per (pair, delivery): the rating that delivery leaves for the pair (stored fact as ``STORED``)."""
    per_delivery = staged.groupBy("delivery", *FACT_KEY).agg(F.max("rating").alias("rating"))
    return (fact.select(F.lit(STORED).alias("delivery"), *FACT_KEY, "rating")
            .unionByName(per_delivery.select("delivery", *FACT_KEY, "rating")))


def upsert_columns(target: DataFrame, source: DataFrame, key: str = "book_id",
                   update=("source_book_id",), columns=DIM_BOOK_COLUMNS) -> DataFrame:
    """Insert new keys whole; on known keys overwrite only ``update`` columns, NULL included.

    Both sides must hold one row per key (see ``enforce_unique_key``).
    """
    t = target.select(*columns).withColumn("_in_target", F.lit(True)).alias("t")
    s = source.select(*columns).withColumn("_in_source", F.lit(True)).alias("s")
    joined = t.join(s, F.col(f"t.{key}") == F.col(f"s.{key}"), "full_outer")
    in_t = F.col("t._in_target").isNotNull()
    in_s = F.col("s._in_source").isNotNull()
    out = []
    for c in columns:
        if c == key:
            expr = F.coalesce(F.col(f"t.{c}"), F.col(f"s.{c}"))
        elif c in update:
            expr = F.when(in_s, F.col(f"s.{c}")).otherwise(F.col(f"t.{c}"))
        else:
            expr = F.when(in_t, F.col(f"t.{c}")).otherwise(F.col(f"s.{c}"))
        out.append(expr.alias(c))
    return joined.select(*out)
