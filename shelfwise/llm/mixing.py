"""Mix sources to target weights by handing out blocks of words.

Every source gets a target number of words.  The targets are filled with
equal blocks, given out by the Sainte-Lague method: the next block always goes
to the party with the highest quotient ``votes / (2 * blocks + 1)``.  A party is
a shard of a source, so a source that holds most of the corpus is still worked
on by many tasks.  Within a shard a seeded hash puts the documents in order, and
the shard's blocks are the first ones of that order, started again from the top
when the shard has to be repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.operators.ranking import global_row_number
from shelfwise.session import checkpoint_root, new_work_dir

WORD = r"[^\x20\x09-\x0D]+"
BLOCK_WORDS = 32
SHARD_WORDS = 1 << 17


def cycled_weights(documents: DataFrame, cycle: tuple[int, ...]) -> DataFrame:
    """``source, weight``: sources in code point order, NULL last, take the weights of ``cycle`` in turn."""
    ranked = global_row_number(documents.select("source").distinct(), [F.col("source").asc_nulls_last()], "rank")
    turn = F.array(*[F.lit(float(w)) for w in cycle])
    return ranked.select("source", F.get(turn, (F.col("rank") - 1) % len(cycle)).alias("weight"))


def source_targets(sources: DataFrame, share: float, repeat: float) -> DataFrame:
    """Add ``target``: ``share`` of all words, split by ``weight`` but at most ``repeat`` times a source's words.

    What a capped source can't take is split again among the others by weight.
    Missing and negative weights count as 0.
    """
    weight = F.greatest(F.coalesce(F.col("weight"), F.lit(0.0)), F.lit(0.0)).cast("decimal(20,6)")
    sources = sources.withColumn("_weight", weight)
    cap = F.col("source_size") * F.lit(float(repeat))
    total, weights = sources.agg(F.sum("source_size"), F.sum("_weight")).first()
    wanted = min(share, repeat) * (total or 0)
    level = wanted / float(weights) if weights else 0.0
    while True:
        over = cap <= F.col("_weight").cast("double") * F.lit(level)
        capped, open_weight = sources.agg(
            F.sum(F.when(over, F.col("source_size"))), F.sum(F.when(~over, F.col("_weight")))).first()
        if not open_weight:
            break
        raised = (wanted - repeat * (capped or 0)) / float(open_weight)
        if raised <= level:
            break
        level = raised
    return sources.withColumn("target", F.least(cap, F.col("_weight").cast("double") * F.lit(level))).drop("_weight")


def apportion(parties: DataFrame, keys: list[str], seats: int) -> DataFrame:
    """Add ``seats`` to each party: ``seats`` in all, by the highest quotients of its ``votes``.

    Two divisors bound the answer: seats with a quotient above the first are
    certain, those below the second are impossible.  Only the few between them,
    at most two per party, are ranked.
    """
    votes, count = parties.agg(F.sum(F.col("votes").cast("decimal(38,6)")), F.count(F.lit(1))).first()
    if not votes or seats <= 0:
        return parties.withColumn("seats", F.lit(0).cast("long"))
    votes = float(votes)

    def seats_at(divided: float):
        return F.floor(F.col("votes") * F.lit(max(divided, 0.0) / votes) + 0.5).cast("long")

    certain = seats_at(seats - count / 2) if seats > count / 2 else F.lit(0).cast("long")
    # The margin of one keeps rounding errors of the division harmless.
    bounded = parties.withColumn("_certain", F.greatest(certain - 1, F.lit(0).cast("long"))) \
                     .withColumn("_possible", seats_at(seats + count / 2) + 1)
    left = seats - bounded.agg(F.sum("_certain")).first()[0]
    open_seats = bounded.select(*keys, "votes", F.explode(F.sequence(F.col("_certain") + 1, "_possible")).alias("_seat"))
    ranked = global_row_number(
        open_seats.withColumn("_quotient", F.col("votes") / (2 * F.col("_seat") - 1)),
        [F.col("_quotient").desc(), *[F.col(k) for k in keys], F.col("_seat")], "_rank")
    won = ranked.where((F.col("_rank") <= left) & (F.col("votes") > 0)).groupBy(*keys).agg(F.count(F.lit(1)).alias("_won"))
    return (bounded.join(won, keys, "left")
            .withColumn("seats", F.col("_certain") + F.coalesce("_won", F.lit(0)))
            .drop("_certain", "_possible", "_won"))


def mix_sources(documents: DataFrame, weights: DataFrame, share: float = 1.5, repeat: float = 2.0,
                block_words: int = BLOCK_WORDS, shard_words: int = SHARD_WORDS, seed: int = 17,
                keep: tuple[str, ...] = ()) -> DataFrame:
    """How many words the mix takes from each document.

    ``documents`` has ``doc_id``, ``text`` and ``source``; ``weights`` has one
    row per source, NULL being a source too.  The mix holds ``share`` times all
    words.  Returns one row per document: ``doc_id``, ``source``, ``size`` in
    words (NULL text: 0), ``source_size``, the source's ``target`` and ``taken``,
    at most ``repeat`` times the size.  Repeated rows count as documents of
    their own.  An empty table gives an empty result.  Columns named in ``keep`` are
    added to the result.
    """
    checkpoint_root(documents.sparkSession)
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    # A key without NULLs, so that documents of no source join like any other.
    order = F.when(F.col("doc_id").isNull(), F.xxhash64("text", F.lit(seed))).otherwise(F.xxhash64("doc_id", F.lit(seed)))
    sized = documents.select(
        *keep, "doc_id", "source", F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("_source"),
        size.alias("size"), order.alias("_order")).checkpoint()
    source_key = F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("_source")
    totals = sized.groupBy("_source").agg(F.sum("size").alias("source_size"))
    sources = source_targets(
        totals.join(weights.select(source_key, "weight"), "_source", "left").checkpoint(), share, repeat)
    sources = sources.withColumn("_shards", F.greatest(F.ceil(F.col("source_size") / shard_words), F.lit(1)))

    # One key for source and shard: grouping by it deals a large source to many tasks.
    sharded = sized.join(sources.drop("weight"), "_source").withColumn(
        "_party", F.concat_ws(":", F.pmod(F.xxhash64("_order"), F.col("_shards")), "_source"))
    parties = (sharded.groupBy("_party")
               .agg(F.sum("size").alias("_shard_size"), F.first("source_size").alias("source_size"),
                    F.first("target").alias("target"))
               .withColumn("votes", F.when(F.col("source_size") > 0, F.col("target") * F.col("_shard_size")
                                           / F.col("source_size")).otherwise(0.0))
               .drop("source_size", "target").checkpoint())
    wanted = parties.agg(F.sum(F.col("votes").cast("decimal(38,6)"))).first()[0] or 0
    quotas = apportion(parties, ["_party"], round(float(wanted) / block_words)).select(
        "_party", "_shard_size",
        F.least(F.col("seats") * block_words, F.floor(F.col("_shard_size") * F.lit(float(repeat)))).alias("_quota"))

    before = Window.partitionBy("_party").orderBy("_order", "doc_id", "size").rowsBetween(
        Window.unboundedPreceding, -1)
    placed = sharded.withColumn("_start", F.coalesce(F.sum("size").over(before), F.lit(0))).join(
        quotas, "_party")
    rounds = F.when(F.col("_shard_size") > 0, F.floor(F.col("_quota") / F.col("_shard_size"))).otherwise(0)
    rest = F.col("_quota") - rounds * F.col("_shard_size")
    part = F.greatest(F.least(rest - F.col("_start"), F.col("size")), F.lit(0))
    return placed.select(*keep, "doc_id", "source", "size", "source_size", "target",
                         (rounds * F.col("size") + part).cast("long").alias("taken"))


def mixed_documents(documents: DataFrame, weights: DataFrame, **options) -> DataFrame:
    """The documents that the mix takes words from, with ``size`` and ``taken`` added.

    Rows are told apart by a number, written down with them, so ``doc_id`` may be NULL or repeated.
    """
    clashing = [c for c in ("size", "taken") if c in documents.columns]
    numbered = documents.drop(*clashing).withColumn("_row", F.monotonically_increasing_id())
    path = new_work_dir(documents.sparkSession, "mix")
    numbered.write.parquet(path)
    numbered = documents.sparkSession.read.schema(numbered.schema).parquet(path)
    taken = mix_sources(numbered, weights, keep=("_row",), **options).where("taken > 0")
    return numbered.join(taken.select("_row", "size", "taken"), "_row").drop("_row")


def mix_by_source_rank(spark, sf_dir: str) -> DataFrame:
    """Mix all documents, sources weighing 5, 2 and 1 in turn, to one and a half times their words."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return mix_sources(documents, cycled_weights(documents, (5, 2, 1))).select(
        "doc_id", "size", "source_size", "target", "taken", "source")
