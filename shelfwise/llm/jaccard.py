"""Link documents whose sets of word shingles are nearly the same, and miss none.

Two sets link when their intersection holds at least three quarters of their
union.  Such sets must share a shingle among the first quarter of each, in any
order that all documents follow.  The order used here puts shingles that many
documents share last, so that common passages don't bring unrelated documents
together.

Similar documents are first put into groups, each built around a leader.  A
token-group matrix then holds the union of every group's leading shingles.  A
document is compared with another group's members only if it meets that union, so
the members of a large group of copies are never compared with one another.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.components import connected_components
from shelfwise.llm.words import distinct, mix, pieces, shingle_sets
from shelfwise.session import new_work_dir

SHINGLE_WORDS = 5
COMMON_DOCUMENTS = 3
MOST_COMMON = 200_000
# Lists of ids up to this long, some 100 MB, travel to the texts; beyond it the texts are shuffled.
MOST_SENT = 4_000_000


def _saved(frame: DataFrame, folder: str) -> DataFrame:
    """Write an intermediate table to the run's shared folder and read it back, which cuts the lineage."""
    path = f"{folder}/{uuid.uuid4().hex[:8]}"
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def _set_key(shingles: np.ndarray) -> int:
    """One number for a whole set; equal sets, and in practice only those, have the same."""
    both = np.bitwise_xor.reduce(shingles, keepdims=True) + np.uint64(len(shingles))
    return int(mix(np.add.reduce(shingles, keepdims=True) + mix(both)).astype(np.int64)[0])


def set_sizes(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``set_key`` (NULL for an empty set) of every document."""
    @F.arrow_udf("struct<n_shingles:bigint,set_key:bigint>")
    def describe(texts: pa.Array) -> pa.Array:
        sizes, keys = [], []
        for piece in pieces(texts):
            for shingles in shingle_sets(piece, SHINGLE_WORDS):
                sizes.append(len(shingles))
                keys.append(_set_key(shingles) if len(shingles) else None)
        return pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), pa.array(keys, pa.int64())], ["n_shingles", "set_key"])

    return documents.select("doc_id", describe("text").alias("set")).select("doc_id", "set.*")


def common_shingles(documents: DataFrame, most: int = MOST_COMMON) -> tuple[np.ndarray, np.ndarray]:
    """Shingles that many documents share, in sorted order, and about how many do.

    They only decide in which order shingles are tried, never whether documents
    link, so a shingle may be missing: counts start at ``COMMON_DOCUMENTS`` within
    a few megabytes of text, and about the ``most`` frequent ones are returned.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch.column(0), 1 << 23):
                sets = shingle_sets(piece, SHINGLE_WORDS)
                each = np.sort(np.concatenate(sets)) if sets else np.zeros(0, np.uint64)
                edges = np.flatnonzero(np.concatenate([[True], each[1:] != each[:-1], [True]])) if len(each) else np.zeros(1, int)
                n = np.diff(edges)
                often = n >= COMMON_DOCUMENTS
                yield pa.RecordBatch.from_arrays(
                    [pa.array(each[edges[:-1][often]].astype(np.int64)), pa.array(n[often].astype(np.int64))], ["shingle", "n"])

    counts = (documents.select("text").mapInArrow(count, "shingle long, n long")
              .groupBy("shingle").agg(F.sum("n").alias("n")).checkpoint())
    level = F.floor(F.log2("n") * 4)
    levels = counts.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect()
    least, total = 0, 0
    for row in levels:
        total += row["count"]
        if total > most:
            least = row["level"] + 1
            break
    table = counts.where(level >= least).toArrow()
    shingles = table["shingle"].to_numpy().astype(np.uint64)
    order = np.argsort(shingles)
    return shingles[order], table["n"].to_numpy()[order]


def leading_shingles(documents: DataFrame, common: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """``token, set_key, n, typical``: the first quarter of each set, rarest shingles first.

    ``typical`` is how common the shingles of the whole set are on average: of a group
    of edited copies, the original has the most.

    Within a task a set that several documents have is given once.
    """
    shingle, often = common

    def lead(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for piece in pieces(batch.column(0)):
                tokens, keys, sizes, lengths, typical = [], [], [], [], []
                for own in shingle_sets(piece, SHINGLE_WORDS):
                    n = len(own)
                    if not n or (key := _set_key(own)) in seen:
                        continue
                    seen.add(key)
                    length = n - -(-3 * n // 4) + 1
                    shares = np.zeros(n, np.int64)
                    if len(shingle):
                        at = np.minimum(np.searchsorted(shingle, own), len(shingle) - 1)
                        shares = np.where(shingle[at] == own, often[at], 0)
                        own = own[np.argsort(shares, kind="stable")]
                    typical.append(int(shares.mean()))
                    tokens.append(own[:length])
                    keys.append(key)
                    sizes.append(n)
                    lengths.append(length)
                if keys:
                    yield pa.RecordBatch.from_arrays([
                        pa.array(np.concatenate(tokens).astype(np.int64)), pa.array(np.repeat(np.array(keys, np.int64), lengths)),
                        pa.array(np.repeat(np.array(sizes, np.int32), lengths)),
                        pa.array(np.repeat(np.array(typical, np.int32), lengths))], ["token", "set_key", "n", "typical"])

    return documents.select("text").mapInArrow(lead, "token long, set_key long, n int, typical int")


def _sets_of(documents: DataFrame, owners: DataFrame, pairs: DataFrame, folder: str) -> DataFrame:
    """``set_key, shingles`` of the sets in ``pairs``, read again from the text of one document each.

    The list of these documents is written and counted first.  Up to ``MOST_SENT``
    of them are sent to where the texts are, so that no text has to move.
    """
    @F.arrow_udf("binary")
    def whole(texts: pa.Array) -> pa.Array:
        return pa.array([s.tobytes() for piece in pieces(texts) for s in shingle_sets(piece, SHINGLE_WORDS)], pa.binary())

    keys = pairs.select(F.explode(F.array("a", "b")).alias("set_key")).distinct()
    wanted = _saved(owners.join(keys, "set_key"), folder)
    if wanted.count() <= MOST_SENT:
        wanted = F.broadcast(wanted)
    return _saved(documents.join(wanted, "doc_id").select("set_key", whole("text").alias("shingles")), folder)


def similar_pairs(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Those of ``pairs`` (``a``, ``b``) whose sets link: 100 * intersection >= 75 * union."""
    @F.arrow_udf("boolean")
    def link(left: pa.Array, right: pa.Array) -> pa.Array:
        out = []
        for a, b in zip(left, right):
            a, b = np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64)
            union = len(distinct(np.concatenate([a, b])))
            out.append(100 * (len(a) + len(b) - union) >= 75 * union)
        return pa.array(out, pa.bool_())

    first = sets.select(F.col("set_key").alias("a"), F.col("shingles").alias("_first"))
    second = sets.select(F.col("set_key").alias("b"), F.col("shingles").alias("_second"))
    return pairs.join(first, "a").join(second, "b").where(link("_first", "_second")).select("a", "b")


def _prefix(n: Column) -> Column:
    return n - F.ceil(3 * n / 4) + 1


def _can_link(shared: Column) -> Column:
    """Whether sets of sizes ``n`` and ``m`` with so many leading tokens in common can link.

    Past the leading part of one of the two, they can share no more than what is left of it.
    """
    n, m = F.col("n"), F.col("m")
    return shared + F.greatest(n - _prefix(n), m - _prefix(m)) >= F.ceil(3 * (n + m) / 7)


def _qualifying(met: DataFrame, key: str) -> DataFrame:
    """The ``key, other`` between which a link is possible; ``met`` has a row for each leading token they share.

    Sets of ``least`` to ``most`` shingles face a group with ``other_least`` to
    ``other_most``.  Two sets share no more leading tokens than their groups do, and
    for a link sets of n and m <= n shingles need at least 3 m / 7 - 9 n / 28 + 1 / 4.
    """
    alike = met.where("4 * most >= 3 * other_least and 4 * other_most >= 3 * least")
    bounds = alike.groupBy(key, "other").agg(
        F.count(F.lit(1)).alias("shared"), F.min("least").alias("least"), F.max("most").alias("most"),
        F.min("other_least").alias("other_least"), F.max("other_most").alias("other_most"))
    return bounds.where("28 * shared >= least(12 * other_least - 9 * most, 12 * least - 9 * other_most) + 7").select(key, "other")


def _seeds(asked: DataFrame, matrix: DataFrame) -> DataFrame:
    """``a, n, other, token``: the tokens by which query ``a`` looks up members of the groups that may hold a link.

    ``asked`` has a row for each leading token of a query and each group ``other`` it
    faces.  If the two share k leading tokens and a link takes r of them, any member that
    links has one of the k - r + 1 that the fewest members have, so the others needn't be
    looked up.  This spares a query the tokens that all members of a large group have.
    """
    faced = matrix.select("token", F.col("group").alias("other"), "least", "most", "members")
    shared = asked.join(faced, ["token", "other"]).where("4 * n >= 3 * least and 4 * most >= 3 * n")
    group = Window.partitionBy("a", "other")
    ranked = (shared.withColumn("shared", F.count(F.lit(1)).over(group))
              .withColumn("least", F.min("least").over(group)).withColumn("most", F.max("most").over(group))
              .withColumn("place", F.row_number().over(group.orderBy("members", "token"))))
    # Sets of n and m <= n shingles need 3 m / 7 - 9 n / 28 + 1 / 4, as between groups.
    needed = F.expr("ceil((greatest(0, least(12 * least - 9 * n, 12 * n - 9 * most)) + 7) / 28)")
    return ranked.where(F.col("place") <= F.col("shared") - needed + 1).select("a", "n", "other", "token")


def _smaller_first(meeting: DataFrame, grouped: DataFrame) -> DataFrame:
    """The pairs ``group, other`` turned so that ``group`` has no more rows in ``grouped`` than ``other``.

    Its members are the ones to ask, so the many members of a large group aren't each
    compared with every small group around it.
    """
    rows = grouped.groupBy("group").count()
    sized = (meeting.join(rows.withColumnRenamed("count", "own"), "group")
             .join(rows.select(F.col("group").alias("other"), F.col("count").alias("others")), "other"))
    turned = F.col("own") > F.col("others")
    return sized.select(F.when(turned, F.col("other")).otherwise(F.col("group")).alias("group"),
                        F.when(turned, F.col("group")).otherwise(F.col("other")).alias("other"))


def similar_documents(documents: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id`` of every document (``doc_id``, ``text``).

    ``component_id`` is the smallest ``doc_id`` that links reach, the document's own
    included.  A text of fewer than five words is one shingle; a NULL text or one
    without words has none and links with nothing, as does a row without ``doc_id``.
    """
    documents = documents.select("doc_id", "text")
    folder = new_work_dir(documents.sparkSession, "jaccard")
    sizes = _saved(set_sizes(documents), folder)

    # Tokens that at least two sets lead with, and for each the most typical of those sets.
    by_token = Window.partitionBy("token")
    leads = leading_shingles(documents, common_shingles(documents))
    shared = _saved(leads.withColumn("_top", F.max(F.struct("typical", "set_key")).over(by_token))
                    .withColumn("_others", F.min("set_key").over(by_token) != F.max("set_key").over(by_token)).where("_others")
                    .select("token", "set_key", "n", F.col("_top.set_key").alias("leader")), folder)
    owners = sizes.where("set_key is not null and doc_id is not null").groupBy("set_key").agg(F.min("doc_id").alias("doc_id"))

    # Groups: a set joins the leader that it shares most tokens with, if they are alike.  Any link
    # missed here is found below.
    tokens = shared.select("token", "set_key", "n")
    chosen = (shared.where("leader <> set_key").groupBy("set_key", "leader").count()
              .groupBy("set_key").agg(F.max_by("leader", F.struct("count", "leader")).alias("b")))
    met = (tokens.join(chosen, "set_key").select("token", F.col("set_key").alias("a"), "n", "b")
           .join(tokens.select("token", F.col("set_key").alias("b"), F.col("n").alias("m")), ["token", "b"]))
    closest = (met.where("4 * n >= 3 * m and 4 * m >= 3 * n").groupBy("a", "b", "n", "m").count()
               .where(_can_link(F.col("count"))).select("a", "b"))
    closest = _saved(closest, folder)
    near = _saved(similar_pairs(closest, _sets_of(documents, owners, closest, folder)), folder)
    groups = connected_components(near)

    # The token-group matrix, and the groups that meet in it.
    grouped = _saved(tokens.distinct().join(
        groups.withColumnRenamed("id", "set_key"), "set_key", "left")
        .withColumn("group", F.coalesce("root", "set_key")).drop("root"), folder)
    matrix = grouped.groupBy("token", "group").agg(
        F.min("n").alias("least"), F.max("n").alias("most"), F.count(F.lit(1)).alias("members"))
    other = matrix.select("token", F.col("group").alias("other"), F.col("least").alias("other_least"), F.col("most").alias("other_most"))
    meeting = _smaller_first(_qualifying(matrix.join(other, "token").where("group < other"), "group"), grouped)
    meeting = _saved(meeting, folder)

    # Of two groups that meet, each member of the smaller is a query that opens the other only if its union allows a link.
    queries = grouped.select("token", "group", F.col("set_key").alias("a"), "n")
    opened = _saved(_seeds(queries.join(meeting, "group").drop("group"), matrix), folder)
    members = grouped.select("token", F.col("group").alias("other"), F.col("set_key").alias("b"), F.col("n").alias("m"))
    candidates = (opened.join(members, ["token", "other"]).where("4 * n >= 3 * m and 4 * m >= 3 * n")
                  .select("a", "b", "n", "m").distinct())
    leading = grouped.groupBy("set_key").agg(F.collect_list("token").alias("leading"))
    compared = (candidates.join(leading.select(F.col("set_key").alias("a"), F.col("leading").alias("first")), "a")
                .join(leading.select(F.col("set_key").alias("b"), F.col("leading").alias("second")), "b"))
    pairs = _saved(compared.where(_can_link(F.size(F.array_intersect("first", "second")))).select("a", "b"), folder)
    links = near.unionByName(similar_pairs(pairs, _sets_of(documents, owners, pairs, folder)))

    roots = connected_components(links).withColumnRenamed("id", "set_key")
    rooted = owners.join(roots, "set_key", "left").withColumn("root", F.coalesce("root", "set_key"))
    smallest = rooted.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    labels = rooted.join(smallest, "root").select("set_key", "component_id")
    return sizes.join(labels, "set_key", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def distinct_documents(documents: DataFrame) -> DataFrame:
    """One document of each group of near copies, that with the smallest ``doc_id``; columns stay.

    Of rows with the same ``doc_id``, NULL included, and the same text one stays.  A
    ``doc_id`` with several texts goes only if all of them are copies.
    """
    found = similar_documents(documents).groupBy("doc_id").agg(F.bool_and(F.col("component_id") != F.col("doc_id")).alias("copy"))
    kept = documents.join(found.where("copy").select("doc_id"), "doc_id", "left_anti")
    repeated = _saved(documents.groupBy("doc_id").count().where("count > 1").select(F.col("doc_id").alias("_repeated")),
                      new_work_dir(documents.sparkSession, "jaccard"))
    if repeated.isEmpty():
        return kept
    same = F.col("doc_id").eqNullSafe(F.col("_repeated"))
    # Only texts of repeated ids are moved to be compared.
    return kept.join(repeated, same, "left_anti").unionByName(
        kept.join(repeated, same, "left_semi").dropDuplicates(["doc_id", "text"]))


def near_copies(spark, sf_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return similar_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"))
