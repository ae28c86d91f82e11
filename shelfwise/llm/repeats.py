"""Remove passages that occur more than once in a corpus, in one document or in several.

A passage counts when it is at least a window of words long.  Every place where a
repeated window could start is a suffix.  Suffixes are put in order of their words
and dealt to tasks by ranges of that order: the border of a range is a prefix as long
as needed to keep ranges alike in size.  Each task holds the suffix tree of its range,
written as its leaves in order and the length that neighbours share; inner nodes at
least a window deep are the repeats, and adjoining windows make up the longest ones.

Most suffixes never enter a tree.  Every window has an anchor, a short run of its own
words chosen by what these words are, so equal windows have equal anchors.  Only
windows whose anchor occurs twice are followed up.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.words import mix, pieces, text_bytes, word_hashes, word_spans
from shelfwise.session import new_work_dir

WINDOW_WORDS = 35
# What tells texts apart: 96 bits of hash, equal only for equal texts.
TEXT = ["text_key", "text_check"]
LEAF = [*TEXT, "position"]
WHOLE = -1


def exact_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word; capitals count, unlike in ``word_hashes``."""
    hashes = word_hashes(data, starts, ends)
    capitals = np.flatnonzero((data >= 65) & (data <= 90))
    if len(capitals):
        word = np.searchsorted(starts, capitals, "right") - 1
        place = mix((capitals - starts[word]).astype(np.uint64) + np.uint64(0x51ED270B))
        edges = np.flatnonzero(np.diff(word, prepend=-1))
        hashes[word[edges]] = mix(hashes[word[edges]] + np.add.reduceat(place, edges))
    return hashes


def run_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash of each run of ``n`` neighbouring words, put together from runs of 1, 2, 4 and so on."""
    total = len(hashes) - n + 1
    if total <= 0:
        return np.zeros(0, np.uint64)
    runs, done, part, size = np.full(total, n, np.uint64), 0, hashes, 1
    while True:
        if n & size:
            runs = mix(runs * np.uint64(0x9E3779B97F4A7C15) + part[done:done + total])
            done += size
        if done == n:
            return runs
        part = mix(part[:-size] * np.uint64(0xD6E8FEB86659FD93) + part[size:])
        size *= 2


def anchor_places(seeds: np.ndarray, choices: int) -> np.ndarray:
    """For each run of ``choices`` neighbouring seeds the place of the smallest, the first if several are."""
    value, place, size = seeds, np.arange(len(seeds)), 1
    while size < choices:
        step = min(size, choices - size)
        right = value[step:] < value[:-step]
        value = np.where(right, value[step:], value[:-step])
        place = np.where(right, place[step:], place[:-step])
        size += step
    return place


def _hashed(texts: pa.Array, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes of all texts in a row, where each text begins, its seeds, the windows within one text and their anchors."""
    data, bounds = text_bytes(texts)
    starts, ends = word_spans(data, bounds)
    hashes = exact_hashes(data, starts, ends)
    first = np.searchsorted(starts, bounds)
    if len(hashes) < window:
        none = np.zeros(0, np.int64)
        return hashes, first, hashes[:0], none, none
    owner = np.repeat(np.arange(len(texts)), np.diff(first))
    seed = max(1, window // 3)
    seeds = run_hashes(hashes, seed)
    windows = np.flatnonzero(owner[:len(owner) - window + 1] == owner[window - 1:])
    return hashes, first, seeds, windows, anchor_places(seeds, window - seed + 1)[windows]


def _leaves(batch: pa.RecordBatch, first: np.ndarray, places: np.ndarray, at: int) -> list[pa.Array]:
    """``LEAF`` of words at ``places``, for texts from row ``at`` of the batch on."""
    owner = np.searchsorted(first, places, "right") - 1
    rows = pa.array(owner + at)
    return [batch.column(0).take(rows), batch.column(1).take(rows), pa.array((places - first[owner]).astype(np.int32))]


def _keyed() -> list[Column]:
    text = F.coalesce("text", F.lit(""))
    return [F.xxhash64(text).alias("text_key"), F.hash(text).alias("text_check"), text.alias("text")]


def anchors(texts: DataFrame, window: int) -> DataFrame:
    """``seed`` and ``LEAF`` of every anchor; a text that a task has seen before gives none."""
    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[tuple[int, int]] = set()
        for batch in batches:
            new = []
            for key in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                new.append(key not in seen)
                seen.add(key)
            batch, at = batch.filter(pa.array(new, pa.bool_())), 0
            for piece in pieces(batch.column(2)):
                _, first, seeds, _, chosen = _hashed(piece, window)
                places = np.unique(chosen)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(seeds[places].astype(np.int64)), *_leaves(batch, first, places, at)], ["seed", *LEAF])
                at += len(piece)

    return texts.mapInArrow(choose, "seed long, text_key long, text_check int, position int")


def suffixes(texts: DataFrame, window: int) -> DataFrame:
    """``start, middle, rest`` and ``LEAF`` of the windows in ``text`` whose anchor is one of ``anchors``.

    The first three are hashes of the quarter, the next quarter and the half of the window.
    """
    cuts = [0, max(1, window // 4), max(1, window // 2), window]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for piece in pieces(batch.column(2)):
                hashes, first, _, windows, chosen = _hashed(piece, window)
                own = batch.column(3).slice(at, len(piece))
                wanted = np.repeat(first[:-1], np.diff(own.offsets.to_numpy())) + own.flatten().to_numpy()
                listed = np.zeros(len(hashes) + 1, bool)
                listed[wanted] = True
                places = windows[listed[chosen]]
                blocks = [run_hashes(hashes, high - low)[places + low] if high > low and len(places) else np.zeros(len(places), np.uint64)
                          for low, high in zip(cuts, cuts[1:])]
                yield pa.RecordBatch.from_arrays(
                    [*(pa.array(b.astype(np.int64)) for b in blocks), *_leaves(batch, first, places, at)], ["start", "middle", "rest", *LEAF])
                at += len(piece)

    return texts.mapInArrow(cut, "start long, middle long, rest long, text_key long, text_check int, position int")


def deep_leaves(rows: DataFrame, path: list[str]) -> DataFrame:
    """``LEAF`` of the rows that agree with another one in all of ``path``: the leaves below inner nodes of full depth.

    Rows are dealt by ranges of path and leaf, so a node with very many leaves is
    spread over tasks.  The first and last leaf of each range are compared once more
    with those of the other ranges, as a node may lie across a border.
    """
    names = [*path, *LEAF]

    def climb(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, opened = None, False
        for batch in batches:
            if not batch.num_rows:
                continue
            table = pa.Table.from_batches([batch] if held is None else [held, batch]).combine_chunks()
            columns = [table[n].to_numpy() for n in names]
            same = np.ones(len(table) - 1, bool)
            for c in columns[:len(path)]:
                same &= c[1:] == c[:-1]
            copy = same.copy()
            for c in columns[len(path):]:
                copy &= c[1:] == c[:-1]
            # Copies of a leaf stand side by side and count once.
            keep = np.flatnonzero(np.concatenate([[True], ~copy]))
            alike = same[keep[1:] - 1]
            below = np.zeros(len(keep), bool)
            below[1:] |= alike
            below[:-1] |= alike
            kept = table.take(pa.array(keep))
            if not opened:
                yield edge(kept.slice(0, 1))
                opened = True
            yield out(kept.filter(pa.array(below)), False)
            held = kept.slice(len(kept) - 1).to_batches()[0]
        if held is not None:
            yield edge(pa.Table.from_batches([held]))

    def out(table: pa.Table, border: bool) -> pa.RecordBatch:
        n = len(table)
        values = [table[p].combine_chunks() if border else pa.nulls(n, pa.int64()) for p in path]
        leaves = [pa.concat_arrays(table[c].chunks) if table[c].num_chunks else pa.array([], table[c].type) for c in LEAF]
        return pa.RecordBatch.from_arrays([*values, *leaves, pa.array(np.full(n, border))], [*names, "border"])

    def edge(table: pa.Table) -> pa.RecordBatch:
        return out(table, True)

    kinds = ", ".join([*(f"{p} long" for p in path), "text_key long, text_check int, position int, border boolean"])
    ordered = rows.select(*names).repartitionByRange(*names).sortWithinPartitions(*names)
    folder = f"{new_work_dir(rows.sparkSession, 'repeats')}/leaves"
    ordered.mapInArrow(climb, kinds).write.parquet(folder)
    found = rows.sparkSession.read.schema(kinds).parquet(folder)
    node = Window.partitionBy(*path)
    across = found.where("border").withColumn("_leaf", F.struct(*LEAF)).withColumn(
        "_shared", F.min("_leaf").over(node) != F.max("_leaf").over(node)).where("_shared")
    return found.where("not border").select(*LEAF).unionByName(across.select(*LEAF))


def repeated_windows(documents: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """``LEAF`` of each window of ``text`` that also starts elsewhere; ``WHOLE`` as position if the text has a copy."""
    texts = documents.select(*_keyed())
    seeds = deep_leaves(anchors(texts, window), ["seed"])
    wanted = seeds.groupBy(*TEXT).agg(F.collect_set("position").alias("anchors"))
    opened = texts.dropDuplicates(TEXT).join(wanted, TEXT).select(*TEXT, "text", "anchors")
    copied = texts.groupBy(*TEXT).count().where("count > 1").select(*TEXT, F.lit(WHOLE).alias("position"))
    return deep_leaves(suffixes(opened, window), ["start", "middle", "rest"]).unionByName(copied)


def without_repeats(documents: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """``doc_id, n_words, n_removed, kept_text``: every document without the words of repeated windows.

    A window is repeated if its words also start anywhere else, in the same document or
    another; all its places go.  Windows are judged on the texts as given.  Kept words are
    joined by one space.  A NULL text has no words.  Every row gives one row, also without
    ``doc_id`` or repeated; repeated rows are copies of each other.
    """
    @F.arrow_udf("struct<n_words:bigint,n_removed:bigint,kept_text:string>")
    def keep(texts: pa.Array, starts: pa.Array) -> pa.Array:
        totals, removed, kept = [], [], []
        for text, own in zip(texts, starts):
            words = text.as_buffer().to_pybytes().split()
            n = len(words)
            if own.is_valid and n >= window:
                places = own.values.to_numpy()
                if places.min() == WHOLE:
                    places = np.arange(n - window + 1)
                steps = np.zeros(n + 1, np.int64)
                np.add.at(steps, places, 1)
                np.add.at(steps, places + window, -1)
                words = list(compress(words, np.cumsum(steps[:-1]) == 0))
            totals.append(n)
            removed.append(n - len(words))
            kept.append(b" ".join(words))
        return pa.StructArray.from_arrays(
            [pa.array(totals, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
            ["n_words", "n_removed", "kept_text"])

    starts = repeated_windows(documents, window).groupBy(*TEXT).agg(F.collect_set("position").alias("starts"))
    rows = documents.select("doc_id", *_keyed())
    return rows.join(starts, TEXT, "left").select("doc_id", keep("text", "starts").alias("_kept")).select("doc_id", "_kept.*")


def unrepeated_documents(spark, sf_dir: str) -> DataFrame:
    """Every document with the number of its words, of those in repeated passages, and a digest of the rest."""
    kept = without_repeats(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
