"""Find catalogue books that may be one work under two ids, spelled alike but not always the same.

Comparing every two books does not scale, so only those are compared that agree in one
of several small samples of their character sequences (MinHash with banding).  The more
two labels have in common, the surer they meet; the similarity itself is then exact.
Most labels that meet differ too much all the same, as a bitmap of their sequences shows.
Each label takes its books along, and a pair counts only in the first band where it meets.
So pairs are finished where they meet, and only labels move between tasks, never pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.text import first_author
from shelfwise.session import new_work_dir

GRAM = 3
# Labels with a similarity of s meet in some band with a chance of 1 - (1 - s^6)^45: 0.996 at 0.7, 0.003 at 0.2.
BANDS, BAND_HASHES = 45, 6
# A label's bitmap has so many words of 64 bits, enough to tell apart titles of some hundred letters.
WORDS = 16
# A label with more books than this travels in several rows.
BOOKS = 100
_BITMAP = [f"bitmap_{w}" for w in range(WORDS)]


def _plain(text: Column) -> Column:
    """Lower case, with one space for each run of anything but letters, marks and numbers."""
    return F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{M}\p{N}]+", " "))


def without_series(title: Column) -> Column:
    """The title without a last part in brackets, such as the name of a series, unless nothing else is left."""
    return F.regexp_replace(title, r"(?s)^(\s*\S.*)\([^(]*\)\s*\z", "$1")


def book_labels(books: DataFrame) -> DataFrame:
    """``book_id, label``: title and first author without case and punctuation, for books that have both."""
    title, author = _plain(without_series(F.col("title"))), _plain(first_author(F.col("authors")))
    return books.select("book_id", title.alias("_title"), author.alias("_author")).where("_title <> '' and _author <> ''").select(
        "book_id", F.concat("_title", F.lit(" "), "_author").alias("label"))


def _sequences(label: Column) -> Column:
    """The different character sequences of a label."""
    return F.array_distinct(F.transform(F.sequence(F.lit(1), F.length(label) - GRAM + 1), lambda i: F.substring(label, i, GRAM)))


def _sampled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each row with a bitmap of its sequences (``hashes``) and a hash for every band, made of their smallest hashes."""
    factors = np.random.default_rng(1).integers(0, 1 << 63, (BANDS, BAND_HASHES, 2), np.uint64)
    for batch in batches:
        if not batch.num_rows:
            continue
        lists, others = batch.column("hashes"), batch.drop_columns(["hashes"])
        starts = lists.offsets.to_numpy()[:-1] - lists.offsets[0].as_py()
        hashes = lists.flatten().to_numpy().view(np.uint64)
        bits = np.uint64(1) << (hashes & np.uint64(63))
        word = (hashes >> np.uint64(6)) % np.uint64(WORDS)
        bitmap = [np.bitwise_xor.reduceat(np.where(word == w, bits, np.uint64(0)), starts).view(np.int64) for w in range(WORDS)]
        bands = np.zeros((batch.num_rows, BANDS), np.uint64)
        for band in range(BANDS):
            for times, plus in factors[band]:
                mixed = (hashes ^ plus) * (times | np.uint64(1))
                mixed ^= mixed >> np.uint64(32)
                smallest = np.minimum.reduceat(mixed * np.uint64(0x9E3779B97F4A7C15), starts)
                bands[:, band] = (bands[:, band] ^ smallest) * np.uint64(0xD6E8FEB86659FD93) + np.uint64(band)
        offsets = pa.array(np.arange(0, bands.size + 1, BANDS, dtype=np.int32))
        short = pa.array((bands >> np.uint64(32)).astype(np.uint32).view(np.int32).ravel())
        yield pa.RecordBatch.from_arrays([*others.columns, lists.value_lengths(), *map(pa.array, bitmap), pa.ListArray.from_arrays(offsets, short)],
                                         [*others.schema.names, "size", *_BITMAP, "bands"])


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of labels with their exact similarity."""
    @lru_cache(10_000)
    def sequences(label: str) -> set[str]:
        return {label[i:i + GRAM] for i in range(len(label) - GRAM + 1)}

    for batch in batches:
        found = []
        for label, other in zip(batch.column("label").to_pylist(), batch.column("other").to_pylist()):
            one, two = sequences(label), sequences(other)
            common = len(one & two)
            found.append(common / (len(one) + len(two) - common))
        yield batch.append_column("similarity", pa.array(found, pa.float64()))


def met_labels(labels: DataFrame, least: float) -> DataFrame:
    """``label, other`` of labels that meet in a band and whose sizes and bitmaps allow a similarity of ``least``.

    Further columns of ``labels`` come along, those of the other label with ``other_`` before their names.
    A sequence flips one bit of its label's bitmap, so two bitmaps differ in no more
    bits than the labels have sequences that the other one lacks.
    """
    more = [c for c in labels.columns if c != "label"]
    # Sampling takes far longer than the size of the labels suggests, so every core gets a share.
    dealt = labels.repartition(3 * labels.sparkSession.sparkContext.defaultParallelism)
    hashed = dealt.select("label", *more, F.transform(_sequences(F.col("label")), lambda g: F.xxhash64(g)).alias("hashes"))
    types = "".join(f"{f.name} {f.dataType.simpleString()}, " for f in hashed.drop("hashes").schema)
    words = "".join(f"{name} long, " for name in _BITMAP)
    met = hashed.mapInArrow(_sampled, f"{types}size int, {words}bands array<int>").select("*", F.posexplode("bands").alias("band", "hash"))
    one, other = met.alias("one"), met.alias("other")
    differ = sum((F.bit_count(F.col(f"one.{w}").bitwiseXOR(F.col(f"other.{w}"))) for w in _BITMAP), F.lit(0))
    # With n and m sequences, at least s of them common to both, (1 - s) / (1 + s) * (n + m) may differ.
    may = differ * (1 + least) <= (F.col("one.size") + F.col("other.size")) * (1 - least) + 1e-6
    first = F.array_position(F.zip_with("one.bands", "other.bands", lambda a, b: a == b), True) == F.col("one.band") + 1
    same_band = (F.col("one.band") == F.col("other.band")) & (F.col("one.hash") == F.col("other.hash"))
    # Merged, not broadcast: the bands are many times larger than the labels they are estimated from.
    return one.join(other.hint("merge"), same_band & (F.col("one.label") < F.col("other.label")) & may & first).select(
        F.col("one.label").alias("label"), F.col("other.label").alias("other"),
        *[F.col(f"one.{c}").alias(c) for c in more], *[F.col(f"other.{c}").alias(f"other_{c}") for c in more])


def similar_labels(labels: DataFrame, least: float) -> DataFrame:
    """What ``met_labels`` finds with its exact ``similarity``, for labels that share at least ``least`` of their sequences."""
    met = met_labels(labels, least)
    types = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in met.schema)
    return met.mapInArrow(_compared, f"{types}, similarity double").where(F.col("similarity") >= least)


def respelled_books(books: DataFrame, least: float = 0.7) -> DataFrame:
    """``book_id, other_book_id, similarity`` of books whose labels share at least ``least`` of their sequences.

    Similarity is the number of different three-character sequences in both labels,
    divided by those in either.  Books with equal labels are always found, others
    nearly always.  Books without a title or an author are left out.
    """
    named = book_labels(books).distinct()
    path = f"{new_work_dir(books.sparkSession, 'labels')}/labels"
    named.write.parquet(path)
    named = books.sparkSession.read.schema(named.schema).parquet(path)
    place = F.row_number().over(Window.partitionBy("label").orderBy("book_id"))
    labels = named.withColumn("_part", F.floor((place - 1) / BOOKS)).groupBy("label", "_part").agg(
        F.collect_list("book_id").alias("books")).drop("_part")
    unlike = similar_labels(labels, least).select(F.explode("books").alias("a"), "other_books", "similarity").select(
        "a", F.explode("other_books").alias("b"), "similarity")
    first, second = named.withColumnRenamed("book_id", "a"), named.select(F.col("book_id").alias("b"), "label")
    equal = first.join(second, "label").where("a < b").select("a", "b", F.lit(1.0).alias("similarity"))
    return unlike.unionByName(equal).where("a <> b").select(
        F.least("a", "b").alias("book_id"), F.greatest("a", "b").alias("other_book_id"), "similarity")
