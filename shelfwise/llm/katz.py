"""Score texts with a word bigram model that backs off the way Katz described.

Counts up to ``MOST_DISCOUNTED`` are discounted by Good-Turing estimates.  What a
history loses goes to the words never seen after it, in proportion to their word
probabilities, by a weight that makes the probabilities of every history sum to
exactly one.  Words never seen at all share one probability.

Neither the model nor the texts have to fit on one machine: all pairs of neighbours are
dealt by their second word into parts of bounded size, once.  A part counts its pairs
and sums up, for every text and history in it, what the scores are made of.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.words import pieces, text_bytes, word_hashes, word_spans
from shelfwise.session import new_work_dir

MOST_DISCOUNTED = 5
START, END = 1, 2
# Larger pieces pack better, larger parts need more memory in a task.
PIECE_BYTES, TOKENS_A_PART = 12 << 20, 1_000_000
# So many parts at most follow each other in a task, which sums up what they say of a text before it moves.
PARTS_A_TASK = 32
# A word is dealt to several parts, by its history, from this share of a part on.
MOST_OF_PART = 1 / 8
_LOW_COUNTS = [f"r{r}" for r in range(1, MOST_DISCOUNTED + 2)]


def _text_key() -> Column:
    """What tells documents apart: equal only for rows with the same ``doc_id`` and text, which score the same."""
    return F.xxhash64("doc_id", F.col("text").isNull(), "text").alias("text_key")


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The text that each token is in and the token, known by hash; every text ends with ``END``."""
    data, bounds = text_bytes(texts)
    starts, ends = word_spans(data, bounds)
    first = np.searchsorted(starts, bounds)
    words = np.insert(word_hashes(data, starts, ends), first[1:], np.uint64(END)).view(np.int64)
    return np.repeat(np.arange(len(texts)), np.diff(first) + 1), words


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, pa.Array]]:
    """Keys, whether they train, and texts of ``text_key, trains, text`` in pieces."""
    for batch in batches:
        at = 0
        for texts in pieces(batch.column(2), PIECE_BYTES):
            keys, trains = (batch.column(i).slice(at, len(texts)) for i in (0, 1))
            yield keys.to_numpy(), trains.fill_null(False).to_numpy(zero_copy_only=False), texts
            at += len(texts)


def word_counts(documents: DataFrame) -> DataFrame:
    """``word, c, n``: how often each token is in training texts and in all texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, trains, texts in _pieces(batches):
            owner, words = _tokens(texts)
            found, place = np.unique(words, return_inverse=True)
            c = np.bincount(place, trains[owner], len(found)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(c), pa.array(np.bincount(place))], ["word", "c", "n"])

    return documents.select(_text_key(), "trains", "text").mapInArrow(count, "word long, c long, n long").groupBy("word").agg(
        F.sum("c").alias("c"), F.sum("n").alias("n"))


def _packed(values: np.ndarray) -> bytes:
    """Whole numbers in as few bytes each as they need, the first bytes of all before the second ones, which compress better."""
    if values.dtype.kind == "i" and values.min() >= 0:
        values = values.astype(np.min_scalar_type(int(values.max())))
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(len(values), -1).T)
    packer = zlib.compressobj(1, strategy=zlib.Z_RLE)
    return bytes([len(planes)]) + packer.compress(planes) + packer.flush()


def _unpacked(data: bytes) -> np.ndarray:
    size = data[0]
    return np.ascontiguousarray(np.frombuffer(zlib.decompress(data[1:]), np.uint8).reshape(size, -1).T).view(f"u{size}").ravel().astype(np.int64)


_BLOCK = ["texts", "trains", "words", "runs", "histories", "text", "history", "n"]


def dealt_pairs(documents: DataFrame, parts: int, spread: dict[int, int]) -> DataFrame:
    """The distinct pairs of neighbours in each text, packed in blocks, one for each piece of the texts and ``part``.

    A block lists its ``texts``, ``words`` and ``histories`` once.  Its pairs are in order
    of their words, which have ``runs`` pairs each, and name text and history by
    place; ``n`` is how often the text has the pair.  ``spread`` holds the words dealt to several parts.
    """
    frequent = np.array(sorted(spread), np.int64)
    shares = np.array([spread[w] for w in sorted(spread)] + [1], np.int64)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, trains, texts in _pieces(batches):
            owner, words = _tokens(texts)
            found, word = np.unique(words, return_inverse=True)
            found = np.append(found, START)
            history = np.append(len(found) - 1, word[:-1])
            history[np.flatnonzero(np.diff(owner, prepend=-1))] = len(found) - 1
            # Sorted in place, as these are the largest arrays of a task.
            pairs = word.astype(np.uint64)
            for size, place in ((len(found), history), (len(texts), owner)):
                pairs *= np.uint64(size)
                pairs += place.view(np.uint64)
            del words, word, history, owner, place
            pairs.sort()
            first = np.flatnonzero(np.diff(pairs, prepend=~pairs[:1]))
            n = np.diff(first, append=len(pairs))
            pairs, owner = (x.view(np.int64) for x in np.divmod(pairs[first], np.uint64(len(texts))))
            word, history = np.divmod(pairs, len(found))
            del pairs, first
            place = np.searchsorted(frequent, found)
            share = np.where(np.isin(found, frequent), shares[place], 1)
            part = (found[word] % parts + found[history] % share[word]) % parts
            order = np.argsort(part, kind="stable")
            part, word, history, owner, n = (x[order] for x in (part, word, history, owner, n))
            edges = np.flatnonzero(np.diff(part, prepend=-1))
            blocks = []
            for lo, hi in zip(edges, [*edges[1:], len(part)]):
                runs = np.flatnonzero(np.diff(word[lo:hi], prepend=-1))
                own, text = np.unique(owner[lo:hi], return_inverse=True)
                before, at = np.unique(history[lo:hi], return_inverse=True)
                blocks.append((_packed(keys[own]), _packed(trains[own]), _packed(found[word[lo:hi][runs]]),
                               _packed(np.diff(runs, append=hi - lo)), _packed(found[before]), _packed(text), _packed(at), _packed(n[lo:hi])))
            yield pa.RecordBatch.from_arrays(
                [pa.array(part[edges].astype(np.int32)), *(pa.array(column, pa.binary()) for column in zip(*blocks))], ["part", *_BLOCK])

    return documents.select(_text_key(), "trains", "text").mapInArrow(deal, f"part int, {', '.join(f'{c} binary' for c in _BLOCK)}")


def _tally(unknown: float) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """A part's work, from its blocks and its words (``part, word, c, p``); see ``tallies``."""
    def count(blocks: pa.Table, words: pa.Table) -> pa.Table:
        words = words.sort_by("word")
        known, word_count = words["word"].to_numpy(), words["c"].to_numpy()
        p = np.where(word_count > 0, words["p"].to_numpy(), unknown)
        keys, columns, at = [], [], 0
        for block in zip(*(blocks[c].to_pylist() for c in _BLOCK)):
            texts, own, distinct, runs, before, text, history, n = map(_unpacked, block)
            columns.append((text + at, before[history], np.repeat(np.searchsorted(known, distinct), runs), n, own[text]))
            keys.append(texts)
            at += len(texts)
        text, history, word, n, trains = (np.concatenate(c) for c in zip(*columns))
        keys, columns, blocks = np.concatenate(keys), None, None
        order = np.lexsort((history, word))
        text, history, word, n, trains = (x[order] for x in (text, history, word, n, trains))
        new = np.ones(len(order), bool)
        new[1:] = (history[1:] != history[:-1]) | (word[1:] != word[:-1])
        first = np.flatnonzero(new)
        total = np.add.reduceat(n * trains, first)
        c = total[np.cumsum(new) - 1]

        def table(text, history, n, new, starts, base, logs, low) -> pa.Table:
            rows = len(n)
            return pa.table({
                "text": pa.nulls(rows, pa.int64()) if text is None else text, "history": pa.nulls(rows, pa.int64()) if history is None else history,
                "n": n.astype(np.int64), "new": new, "starts": starts, "base": base, "logs": logs, **dict(zip(_LOW_COUNTS, low))})

        def by(place, size):
            return lambda weights: np.bincount(place, weights, size)

        def whole(x):
            return x.astype(np.int64)

        of_text = by(text, at)
        logs = np.log10(np.where(c > 0, c, p[word]))
        texts = table(keys, None, of_text(n), whole(of_text(n * (word_count[word] == 0))), whole(of_text(n * (history == START))),
                      of_text(n * np.log10(word_count[word] + 1)), of_text(n * logs), [whole(of_text(n * (c == r + 1))) for r in range(len(_LOW_COUNTS))])
        first, total = first[total > 0], total[total > 0]
        followed, place = np.unique(history[first], return_inverse=True)
        of_history, none = by(place, len(followed)), np.zeros(len(followed), np.int64)
        histories = table(None, followed, of_history(total), none, none, of_history(p[word[first]]), none.astype(float),
                          [whole(of_history(total == r + 1)) for r in range(len(_LOW_COUNTS))])
        unseen = np.flatnonzero(c == 0)
        none = np.zeros(len(unseen), np.int64)
        return pa.concat_tables([texts, histories, table(
            keys[text[unseen]], history[unseen], n[unseen], none, none, none.astype(float), none.astype(float), [none] * len(_LOW_COUNTS))])

    return count


def tallies(pairs: DataFrame, words: DataFrame, unknown: float, tasks: int) -> DataFrame:
    """What scores are made of, summed up by ``text`` and ``history``.

    * Rows of a text have no history: ``n`` tokens, ``new`` of them in no training text,
      ``starts`` of the text, ``base``, the logarithms of the word counts plus one, ``logs``, those
      of the counts of its pairs or, for pairs not in training, of the second word's
      probability, and how many tokens end a pair counted once (``r1``), twice and so on.
    * Rows of a history have no text: ``n`` words follow it in training, ``base`` is the
      summed probability of the different ones, and ``r1`` of them follow once.
    * Rows with both tell how often a text has words that training never saw after the history.
    """
    low = ", ".join(f"{c} long" for c in _LOW_COUNTS)
    found = pairs.repartition(tasks, "part").groupBy("part").cogroup(words.repartition(tasks, "part").groupBy("part")).applyInArrow(
        _tally(unknown), f"text long, history long, n long, new long, starts long, base double, logs double, {low}")
    return found.groupBy("text", "history").agg(*(F.sum(c).alias(c) for c in found.columns[2:]))


def discounts(of: dict[int, int]) -> list[float]:
    """The part of each count from 1 to ``MOST_DISCOUNTED`` that is kept, from how many entries have each count.

    Where too few entries give a usable Good-Turing estimate, half an occurrence is taken off.
    """
    k = MOST_DISCOUNTED
    kept = []
    for r in range(1, k + 1):
        plain = (r - 0.5) / r
        if of.get(1) and of.get(r) and of.get(r + 1):
            common = (k + 1) * of.get(k + 1, 0) / of[1]
            value = ((r + 1) * of[r + 1] / (r * of[r]) - common) / (1 - common) if common < 1 else plain
            kept.append(value if 0 < value < 1 else plain)
        else:
            kept.append(plain)
    return kept


def _discounted(count: Column, kept: list[float]) -> Column:
    return count * F.coalesce(F.get(F.array(*[F.lit(d) for d in kept]), (count - 1).cast("int")), F.lit(1.0))


def score_texts(documents: DataFrame) -> DataFrame:
    """Scores of every document in ``doc_id, trains, text``; the rows where ``trains`` holds make the model.

    Returns ``doc_id, n_tokens, n_known, train_tokens, base_score, score``.
    ``score`` is the log10 probability of the text, ``base_score`` that of a model of
    single words with one added to each count.  Each row gives a row, also where
    ``doc_id`` is NULL or repeated.
    """
    folder = new_work_dir(documents.sparkSession, "katz")
    spark = documents.sparkSession

    def saved(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.schema(frame.schema).parquet(f"{folder}/{name}")

    words = saved(word_counts(documents), "words")
    total, vocabulary, tokens = words.agg(
        F.coalesce(F.sum("c"), F.lit(0)), F.count_if(F.col("c") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    low = words.where(F.col("c").between(1, MOST_DISCOUNTED + 1)).groupBy("c").count()
    # One occurrence more than counted leaves room for unseen words even if nothing is discounted.
    words = words.withColumn("p", F.when(F.col("c") > 0, _discounted(F.col("c"), discounts(dict(low.collect()))) / (total + 1)).otherwise(0.0))
    unknown = 1.0 - (words.agg(F.sum("p")).first()[0] or 0.0)

    parts = 1 + tokens // TOKENS_A_PART
    share = F.least(F.lit(parts), 1 + F.floor(F.col("n") / (TOKENS_A_PART * MOST_OF_PART))).cast("long")
    spread = dict(words.select("word", share.alias("share")).where("share > 1").collect())
    dealt = words.select("word", "c", "p", F.explode(F.sequence(F.lit(0).cast("long"), share - 1)).alias("_place")).select(
        F.pmod(F.pmod("word", F.lit(parts)) + F.col("_place"), F.lit(parts)).cast("int").alias("part"), "word", "c", "p")
    tasks = max(2 * spark.sparkContext.defaultParallelism, parts // PARTS_A_TASK)
    found = saved(tallies(dealt_pairs(documents, parts, spread), dealt, unknown, tasks), "tallies")

    histories = found.where("text is null")
    counted = histories.agg(*(F.sum(c) for c in _LOW_COUNTS)).first()
    kept = discounts({r: n or 0 for r, n in enumerate(counted, 1)})
    lost = sum((F.col(c) * (r * (1 - d)) for r, (c, d) in enumerate(zip(_LOW_COUNTS, kept), 1)), F.lit(0.0))
    left = histories.select("history", F.log10((1 + lost) / (1 - F.col("base"))).alias("left"))
    backed_off = found.where("text is not null and history is not null").select("text", "history", "n").join(left, "history").groupBy(
        "text").agg(F.sum(F.col("n") * F.col("left")).alias("left"))
    # Every word is the history of the next, so ``base`` also holds what all histories of the text are divided by.
    discount = sum((F.col(c) * float(np.log10(d)) for c, d in zip(_LOW_COUNTS, kept)), F.lit(0.0))
    score = F.col("logs") + discount - F.col("base") + F.coalesce("left", F.lit(0.0))
    # Equal rows share a key and are summed up together; each text starts once, which tells how many there are.
    scores = found.where("text is not null and history is null").join(backed_off, "text", "left").select(
        F.col("text").alias("text_key"), (F.col("n") / F.col("starts")).cast("long").alias("n_tokens"),
        ((F.col("n") - F.col("new")) / F.col("starts")).cast("long").alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        ((F.col("base") - F.col("n") * float(np.log10(total + vocabulary + 1))) / F.col("starts")).alias("base_score"),
        (score / F.col("starts")).alias("score"))
    return documents.select("doc_id", _text_key()).join(scores, "text_key").drop("text_key")


def document_scores(spark, sf_dir: str) -> DataFrame:
    """Log probability of every document, learned from six sevenths of them."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(7)) == 2
    scores = score_texts(documents.select("doc_id", (~held_out).alias("trains"), "text"))
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
