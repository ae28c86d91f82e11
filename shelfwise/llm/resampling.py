"""Draw the documents that look most like a target text collection, at random but in proportion.

Word runs fall into buckets.  A bucket's gain says how much more often it occurs in
the target than in the corpus, and a document's weight is the mean gain of its runs.
Weights are looked up in one array of gains, whose size does not depend on the data.
Adding Gumbel noise to the weights and taking the highest sums draws documents in
proportion to their likelihood ratio, without replacement.

The lowest score drawn is found without sorting everything: a quantile sketch gives a
bracket around it, exact counts of the scores outside say whether it holds the
cutoff or must be widened, and only scores inside are put in order.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.words import pieces, text_bytes, word_spans
from shelfwise.operators.ranking import global_row_number
from shelfwise.session import new_work_dir

BUCKETS = 10_000
_LONG_WORD = 64
_MASK = np.uint32(0xFFFFFFFF)


def _word_bytes() -> np.ndarray:
    """What each byte counts as: digits, small letters and bytes above 127 as they are, capitals small, others a space."""
    value = np.full(256, 32, np.uint8)
    for low, high in ((48, 58), (97, 123), (128, 256)):
        value[low:high] = np.arange(low, high)
    value[65:91] = np.arange(97, 123)
    return value


def _crc_steps() -> np.ndarray:
    """The effect of each byte on a CRC-32 register."""
    steps = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        steps = (steps >> np.uint32(1)) ^ np.where(steps & np.uint32(1), np.uint32(0xEDB88320), np.uint32(0))
    return steps


_WORD_BYTES, _CRC_STEPS = _word_bytes(), _crc_steps()


def crc32(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, before: np.ndarray | None = None) -> np.ndarray:
    """The CRC-32 of each word, all words at once; ``before`` holds that of what stands in front of each."""
    out = np.zeros(len(starts), np.uint32) if before is None else before.astype(np.uint32)
    sizes = ends - starts
    for i in np.flatnonzero(sizes > _LONG_WORD):
        out[i] = zlib.crc32(data[starts[i]:ends[i]].tobytes(), int(out[i]))
    order = np.argsort(-np.where(sizes > _LONG_WORD, 0, sizes), kind="stable")
    left = np.cumsum(np.bincount(np.where(sizes > _LONG_WORD, 0, sizes), minlength=_LONG_WORD + 1)[::-1])[::-1]
    state, at = out[order] ^ _MASK, starts[order]
    for k in range(_LONG_WORD):
        n = left[k + 1] if k + 1 < len(left) else 0
        if not n:
            break
        state[:n] = _CRC_STEPS[(state[:n] ^ data[at[:n] + k]) & np.uint32(255)] ^ (state[:n] >> np.uint32(8))
    out[order] = state ^ _MASK
    return out


def run_buckets(texts: pa.Array, longest_run: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bucket of every run of 1 to ``longest_run`` words, the text that each is in, and the words of each text."""
    data, bounds = text_bytes(texts)
    data = _WORD_BYTES[data]
    starts, ends = word_spans(data, bounds)
    n_words = np.diff(np.searchsorted(starts, bounds))
    owner = np.repeat(np.arange(len(texts)), n_words)
    value = crc32(data, starts, ends)
    values, owners = [value], [owner]
    for n in range(1, min(longest_run, len(owner))):
        zero = np.zeros(len(value) - 1, np.int64)
        value = crc32(data, starts[n:], ends[n:], crc32(np.array([32], np.uint8), zero, zero + 1, value[:-1]))
        inside = owner[n:] == owner[:-n]
        values.append(value[inside])
        owners.append(owner[:-n][inside])
    return np.concatenate(values) % np.uint32(buckets), np.concatenate(owners), n_words


def bucket_counts(texts: DataFrame, longest_run: int = 1, buckets: int = BUCKETS) -> np.ndarray:
    """How many word runs of all ``text`` fall into each bucket; tasks add up their own before anything moves."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for piece in pieces(batch.column(0)):
                total += np.bincount(run_buckets(piece, longest_run, buckets)[0], minlength=buckets)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["bucket", "n"])

    sums = texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(buckets, np.int64)
    counts[sums["bucket"].to_numpy()] = sums["n"].to_numpy()
    return counts


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log of how much more frequent each bucket is in the target, with one added to each count."""
    size, all_corpus, all_target = len(corpus), float(corpus.sum()), float(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1.0) * (all_corpus + size) / ((s + 1.0) * (all_target + size))))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def scored_documents(documents: DataFrame, gain: np.ndarray, longest_run: int = 1, seed: int = 2024) -> DataFrame:
    """``doc_id, n_words, n_features, weight, score`` of every document.

    ``weight`` is the mean gain of the document's word runs, rounded down, and 0 without
    any; ``score`` adds Gumbel noise that depends on ``seed`` and ``doc_id`` alone.
    """
    @F.arrow_udf("struct<n_words:bigint,n_features:bigint,weight:bigint>")
    def weigh(texts: pa.Array) -> pa.Array:
        words, features, weights = [], [], []
        for piece in pieces(texts):
            bucket, owner, n_words = run_buckets(piece, longest_run, len(gain))
            n = np.bincount(owner, minlength=len(piece))
            total = np.zeros(len(piece), np.int64)
            np.add.at(total, owner, gain[bucket])
            words.append(n_words)
            features.append(n)
            weights.append(total // np.maximum(n, 1))
        return pa.StructArray.from_arrays(
            [pa.array(np.concatenate(c).astype(np.int64) if c else np.zeros(0, np.int64)) for c in (words, features, weights)],
            ["n_words", "n_features", "weight"])

    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    uniform = (F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    noise = F.floor(-1000 * F.log(-F.log(uniform)))
    return documents.select("doc_id", weigh("text").alias("_w")).select("doc_id", "_w.*", (F.col("_w.weight") + noise).alias("score"))


def cutoff(scores: DataFrame, k: int, margin: float = 0.01) -> tuple[int, int | None] | None:
    """``score`` and ``doc_id`` of row ``k`` in falling order of score, ties by ``doc_id``; None for no row.

    Only scores between two quantiles of a sketch are sorted.  How many lie above and
    between them is counted exactly, and the bracket widened until it holds row ``k``.
    """
    n = scores.count()
    if not 0 < k <= n:
        return None
    sketch = scores.agg(F.kll_sketch_agg_bigint("score").alias("sketch")).first()["sketch"]
    while True:
        ranks = [max(0.0, 1 - k / n - margin), min(1.0, 1 - k / n + margin)]
        low, high = scores.sparkSession.range(1).select(
            *(F.kll_sketch_get_quantile_bigint(F.lit(sketch), F.lit(r)) for r in ranks)).first()
        low, high = (low if ranks[0] > 0 else None), (high if ranks[1] < 1 else None)
        above = F.lit(False) if high is None else F.col("score") > high
        below = F.lit(False) if low is None else F.col("score") < low
        n_above, n_below = scores.agg(F.count_if(above), F.count_if(below)).first()
        if n_above < k <= n - n_below:
            inside = global_row_number(scores.where(~above & ~below).select("score", "doc_id"), _order(), kind="long")
            return tuple(inside.where(F.col("row_number") == k - n_above).select("score", "doc_id").first())
        margin *= 4


def _order() -> list[Column]:
    return [F.desc("score"), F.asc_nulls_first("doc_id")]


def resample(documents: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20,
             longest_run: int = 1, buckets: int = BUCKETS, seed: int = 2024) -> DataFrame:
    """``doc_id, n_words, n_features, weight, score, rank`` of every document; those drawn have a ``rank`` from 1 on.

    ``percent`` of the documents with at least ``least_words`` words are drawn, rounded
    down, by highest score, ties by smaller ``doc_id``.  A NULL text has no words.  A row
    without ``doc_id`` is drawn like any other; repeated rows take ranks one after the other.
    """
    spark = documents.sparkSession
    gain = gains(bucket_counts(documents, longest_run, buckets), bucket_counts(target, longest_run, buckets))
    path = f"{new_work_dir(spark, 'resampling')}/scores"
    scored_documents(documents, gain, longest_run, seed).write.parquet(path)
    scores = spark.read.parquet(path)
    eligible = scores.where(F.col("n_words") >= least_words)
    k = eligible.count() * percent // 100
    last = cutoff(eligible, k)
    none = F.lit(None).cast("long")
    if last is None:
        return scores.withColumn("rank", none)
    score, doc_id = last
    # A NULL id comes before all others.
    tied = F.col("doc_id").isNull() | (F.col("doc_id") <= F.lit(doc_id) if doc_id is not None else F.lit(False))
    reached = (F.col("n_words") >= least_words) & ((F.col("score") > score) | ((F.col("score") == score) & tied))
    drawn = global_row_number(scores.where(reached), _order(), "rank", kind="long")
    # Repeated rows at the cutoff may be more than are left to draw.
    drawn = drawn.withColumn("rank", F.when(F.col("rank") <= k, F.col("rank")))
    return drawn.unionByName(scores.where(~reached).withColumn("rank", none))


def drawn_documents(spark, sf_dir: str) -> DataFrame:
    """A tenth of the documents, drawn to look like the benchmark; documents not drawn have no rank."""
    found = resample(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return found.select("doc_id", "n_features", "weight", "score", "rank")
