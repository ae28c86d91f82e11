"""Find passages of test sets in training text, also edited ones.

Pairs of neighbouring words of the test items are counted in the corpus.  An
alignment that is good enough matches so many pairs of its item that some of them
can be left out: the commonest.  The others become seeds, and none of them can be
missing from every good alignment.  Where a seed occurs in a document, the words
around it are aligned with the item by the Smith-Waterman algorithm, and the share
of the item that the alignment recovers is the score.
"""

from __future__ import annotations

import math
from bisect import bisect
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.words import joined, pieces, text_bytes, word_hashes, word_spans

SEED_WORDS = 2
LEAST_WORDS = 3
MIN_SCORE = 0.5
# So many words in common prove a copy, however long the item is; texts that copy nothing reach about half of it.
MIN_WORDS = 13
BLOCK_BYTES = 16 << 20

LEAKS = "array<struct<item_id:bigint,score:double,start:bigint,end:bigint>>"


@dataclass
class SeedIndex:
    """Seeds in sorted order with the item and the word of the item where each begins.

    ``least`` is the alignment score, in words, that proves a copy of each item.
    """

    seeds: np.ndarray
    items: np.ndarray
    places: np.ndarray
    item_ids: list[int | None]
    item_words: list[np.ndarray]
    item_pairs: list[np.ndarray]
    least: list[int]


def _hashed(texts: pa.Array) -> tuple[np.ndarray, ...]:
    data, bounds = text_bytes(texts)
    starts, ends = word_spans(data, bounds)
    return data, bounds, starts, ends, word_hashes(data, starts, ends), np.searchsorted(starts, bounds)


def _item_words(texts: list[str | None]) -> list[np.ndarray]:
    *_, hashes, first = _hashed(pa.array(texts, pa.string()))
    return [hashes[lo:hi] for lo, hi in zip(first[:-1], first[1:])]


def count_ngrams(documents: DataFrame, wanted: np.ndarray) -> np.ndarray:
    """How often each n-gram of ``wanted`` (sorted hashes) occurs in all ``documents``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(wanted), np.int64)
        for batch in batches:
            for texts in pieces(batch.column(0)):
                *_, hashes, first = _hashed(texts)
                runs = joined(hashes, SEED_WORDS)
                crossing = first[1:-1, None] - np.arange(1, SEED_WORDS)
                keep = np.ones(len(runs), bool)
                keep[crossing[(crossing >= 0) & (crossing < len(runs))]] = False
                runs = runs[keep]
                at = np.minimum(np.searchsorted(wanted, runs), len(wanted) - 1)
                total += np.bincount(at[wanted[at] == runs], minlength=len(wanted))
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["ngram", "n"])

    counts = np.zeros(len(wanted), np.int64)
    if len(wanted):
        for row in documents.select("text").mapInArrow(count, "ngram long, n long").groupBy("ngram").agg(F.sum("n")).collect():
            counts[row[0]] = row[1]
    return counts


def least_score(length: int, min_score: float, min_words: int) -> int:
    """The fewest words that an alignment must recover of an item of ``length`` words."""
    return max(min(math.ceil(min_score * length - 1e-9), min_words), LEAST_WORDS)


def build_index(documents: DataFrame, item_ids: list[int | None], texts: list[str | None],
                min_score: float = MIN_SCORE, min_words: int = MIN_WORDS) -> SeedIndex:
    """Seeds of the given items: their pairs of words without the commonest in ``documents``.

    Matches of an alignment are cut into runs by edits, each of which costs a word, so
    a score of ``s`` has at least ``s - 1`` matched pairs.  Leaving out ``s - 2`` pairs
    of the item therefore leaves a seed in every such alignment.
    """
    words = _item_words(texts)
    grams = [joined(w, SEED_WORDS) for w in words]
    least = [least_score(len(w), min_score, min_words) for w in words]
    wanted = np.unique(np.concatenate(grams)) if grams else np.zeros(0, np.uint64)
    counts = count_ngrams(documents, wanted)
    places = [np.argsort(counts[np.searchsorted(wanted, own)], kind="stable")[:max(len(own) - s + 2, 0)]
              for own, s in zip(grams, least)]
    seeds = np.concatenate([own[at] for own, at in zip(grams, places)] or [np.zeros(0, np.uint64)])
    items = np.repeat(np.arange(len(words)), [len(at) for at in places])
    order = np.argsort(seeds, kind="stable")
    return SeedIndex(seeds[order], items[order], np.concatenate(places or [np.zeros(0, np.int64)])[order], item_ids, words,
                     [np.unique(own) for own in grams], least)


def _grouped(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """The distinct ``keys``, which are in order, and the ``values`` of each."""
    edges = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[edges], np.split(values, edges[1:])


def _best_end(item: np.ndarray, text: np.ndarray) -> tuple[int, int, int]:
    """Highest local alignment score and how many words of item and text lie before its end.

    An equal word adds 1; a changed, missing or added word costs 1.
    """
    row = np.zeros(len(text) + 1, np.int64)
    steps = np.arange(len(text) + 1)
    best, item_end, text_end = 0, 0, 0
    for i, word in enumerate(item):
        down = np.maximum(row - 1, 0)
        down[1:] = np.maximum(down[1:], row[:-1] + np.where(text == word, 1, -1))
        row = np.maximum.accumulate(down + steps) - steps
        top = int(row.argmax())
        if row[top] > best:
            best, item_end, text_end = int(row[top]), i + 1, top
    return best, item_end, text_end


def align(item: np.ndarray, text: np.ndarray) -> tuple[int, int, int]:
    """Words of the item recovered by the best Smith-Waterman alignment, and the words of ``text`` it spans."""
    best, item_end, text_end = _best_end(item, text)
    if not best:
        return 0, 0, 0
    _, _, length = _best_end(item[:item_end][::-1], text[:text_end][::-1])
    return best, text_end - length, text_end


def _item_leaks(words: np.ndarray, pairs: np.ndarray, diagonals: np.ndarray, index: SeedIndex, i: int) -> list[tuple]:
    """Passages of one document that copy item ``i``: first word, end and score in words.

    ``diagonals`` has, in order, the words where the item would begin for each seed found.
    """
    item, least = index.item_words[i], index.least[i]
    # An alignment that reaches ``least`` can't add or leave out more words than this.
    slack = len(item) - least
    found, reached = [], None
    for diagonal in diagonals:
        if reached is not None and diagonal <= reached:
            continue
        reached = diagonal + slack
        low, high = max(0, diagonal - slack), min(len(words), reached + len(item) + slack)
        own, near = index.item_pairs[i], pairs[low:high - 1]
        if np.count_nonzero(own[np.minimum(np.searchsorted(own, near), len(own) - 1)] == near) < least - 1:
            continue
        stretches = [(low, high)]
        while stretches:
            low, high = stretches.pop()
            score, start, end = align(item, words[low:high])
            if score >= least:
                found.append((score, low + start, low + end))
                stretches += [(low, low + start), (low + end, high)]
    # Windows overlap: of passages that do, the best stays.
    kept: list[tuple] = []
    for score, start, end in sorted(found, key=lambda f: (-f[0], f[1])):
        place = bisect(kept, (start, end, score))
        if (not place or kept[place - 1][1] <= start) and (place == len(kept) or end <= kept[place][0]):
            kept.insert(place, (start, end, score))
    return kept


def leaks_in(text: str | Column, index: SeedIndex) -> Column:
    """The passages of a text that copy an item: ``item_id``, ``score``, ``start`` and ``end`` in code points."""
    short: dict[bytes, list[int]] = {}
    for item, own in enumerate(index.item_words):
        if 0 < len(own) < LEAST_WORDS:
            short.setdefault(own.tobytes(), []).append(item)

    @F.arrow_udf(LEAKS)
    def find(texts: pa.Array) -> pa.Array:
        out = []
        for piece in pieces(texts):
            data, bounds, starts, ends, hashes, first = _hashed(piece)
            runs = joined(hashes, SEED_WORDS)
            low = np.searchsorted(index.seeds, runs)
            hits = np.flatnonzero(index.seeds[np.minimum(low, len(index.seeds) - 1)] == runs) if len(index.seeds) else low[:0]
            owners = np.searchsorted(first, hits, side="right") - 1
            inside = hits + SEED_WORDS <= first[owners + 1]
            hits, owners = hits[inside], owners[inside]
            found: list[list[dict]] = [[] for _ in range(len(piece))]

            def leak(owner: int, item: int, start: int, end: int, score: int) -> dict:
                places = starts[first[owner] + start], ends[first[owner] + end - 1]
                start, end = (int(np.count_nonzero((data[bounds[owner]:p] & 0xC0) != 0x80)) for p in places)
                return {"item_id": index.item_ids[item], "score": score / len(index.item_words[item]), "start": start, "end": end}

            for owner, own in zip(*_grouped(owners, hits)):
                words, pairs = hashes[first[owner]:first[owner + 1]], runs[first[owner]:first[owner + 1] - 1]
                n = np.searchsorted(index.seeds, runs[own], side="right") - low[own]
                rows = np.repeat(low[own] - np.cumsum(n) + n, n) + np.arange(n.sum())
                diagonals = np.repeat(own - first[owner], n) - index.places[rows]
                order = np.lexsort((diagonals, index.items[rows]))
                for item, own_diagonals in zip(*_grouped(index.items[rows][order], diagonals[order])):
                    for start, end, score in _item_leaks(words, pairs, own_diagonals, index, item):
                        found[owner].append(leak(owner, item, start, end, score))
            for owner in np.flatnonzero(np.diff(first) < LEAST_WORDS) if short else ():
                words = hashes[first[owner]:first[owner + 1]]
                found[owner].extend(leak(owner, item, 0, len(words), len(words)) for item in short.get(words.tobytes(), ()))
            out.extend(found)
        return pa.array(out, pa.list_(pa.struct([("item_id", pa.int64()), ("score", pa.float64()),
                                                 ("start", pa.int64()), ("end", pa.int64())])))

    return find(text)


def leaks_from(documents: DataFrame, benchmark: DataFrame, min_score: float = MIN_SCORE, min_words: int = MIN_WORDS) -> Column:
    """A column for ``documents``: the passages of ``text`` that copy an item of ``benchmark`` (``item_id``, ``text``).

    A passage is a copy if its alignment recovers the share ``min_score`` of the item
    or, of a long item, ``min_words`` words.

    The items travel to every task.  They are taken in blocks of at most about
    ``BLOCK_BYTES`` of text, with one pass over the documents for each, so a
    benchmark of any size fits.  An item of fewer than ``LEAST_WORDS`` words
    says too little to prove a leak inside other text; it is found where a document is
    nothing but these words.  NULL items are left out; a NULL document has no leaks.
    """
    items = benchmark.select("item_id", "text").where("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = int(size // BLOCK_BYTES) + 1
    leaks = []
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).orderBy("item_id", "text").collect()
        index = build_index(documents, [r["item_id"] for r in rows], [r["text"] for r in rows], min_score, min_words)
        leaks.append(leaks_in("text", index))
    return leaks[0] if blocks == 1 else F.concat(*leaks)


def clean_documents(documents: DataFrame, benchmark: DataFrame, min_score: float = MIN_SCORE,
                    min_words: int = MIN_WORDS) -> DataFrame:
    """The documents without a leak, with their columns as they were."""
    return documents.where(F.size(leaks_from(documents, benchmark, min_score, min_words)) == 0)


def benchmark_leaks(spark, sf_dir: str) -> DataFrame:
    """Every passage of ``documents`` that copies an item of ``benchmark``, edited copies included."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    leaks = leaks_from(documents, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return documents.select("doc_id", F.explode(leaks).alias("leak")).select("doc_id", "leak.*")
