"""Link embeddings that point in nearly the same direction.

Vectors with the same label are dealt into tiles, and every two tiles are compared
by one product of int8 codes.  Each vector knows how far its code is from it, which
bounds the error of every entry; only pairs whose bound straddles the threshold are
computed again in double precision.  Tiles report how many links each vector has and
a spanning tree of the links, never the links themselves, and equal vectors are
compared once, so a large group of copies stays small.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.components import connected_components
from shelfwise.session import checkpoint_root

THRESHOLD = 0.93
TILE_ROWS = 2048


def quantise(units: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """int8 codes of unit vectors, the step of each code, and each vector's distance from its code."""
    steps = np.abs(units).max(axis=1, keepdims=True) / 127
    codes = np.rint(units / steps).astype(np.int8)
    return codes, steps[:, 0], np.linalg.norm(units - codes * steps, axis=1) * (1 + 1e-9) + 1e-12


def linked(left: np.ndarray, right: np.ndarray, threshold: float) -> np.ndarray:
    """Which unit vectors of ``left`` and ``right`` have a cosine of at least ``threshold``."""
    (a, a_step, a_off), (b, b_step, b_off) = quantise(left), quantise(right)
    # Products of int8 codes are whole numbers below 2**24 up to 1040 dimensions: float32 holds them exactly.
    exact = np.float32 if left.shape[1] <= 1040 else np.float64
    cosine = (a.astype(exact) @ b.astype(exact).T).astype(np.float64)
    cosine *= a_step[:, None]
    cosine *= b_step[None, :]
    cosine -= threshold
    off = a_off[:, None] + (1 + a_off)[:, None] * b_off[None, :]
    links = cosine >= off
    rows, columns = np.nonzero(np.abs(cosine) <= off)
    for lo in range(0, len(rows), 1 << 15):
        r, c = rows[lo:lo + (1 << 15)], columns[lo:lo + (1 << 15)]
        links[r, c] = np.einsum("ij,ij->i", left[r], right[c]) >= threshold
    return links


def _tile_links(threshold: float):
    def compare(key: tuple, table: pa.Table) -> pa.Table:
        first, second = key[2].as_py(), key[3].as_py()
        ids, copies = table["vec_id"].to_numpy(), table["copies"].to_numpy()
        flat = table["embedding"].combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64)
        vectors = flat.reshape(len(ids), -1)
        vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
        units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        tile = table["tile"].to_numpy()
        a, b = np.flatnonzero(tile == first), np.flatnonzero(tile == second)
        links = linked(units[a], units[b], threshold)
        if first == second:
            np.fill_diagonal(links, False)
        count = np.zeros(len(ids), np.int64)
        count[a] = links @ copies[b]
        count[b] = copies[a] @ links
        root = ids.copy()
        top = np.iinfo(np.int64).max
        while len(a) and len(b):
            was = root.copy()
            root[a] = np.minimum(root[a], np.where(links, root[b][None, :], top).min(axis=1))
            root[b] = np.minimum(root[b], np.where(links, root[a][:, None], top).min(axis=0))
            if (root == was).all():
                break
        found = count > 0
        return pa.table({"vec_id": ids[found], "n": count[found], "root": root[found]})

    return compare


def similar_vectors(embeddings: DataFrame, threshold: float = THRESHOLD, tile_rows: int = TILE_ROWS) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` of every vector in ``vec_id, embedding, label``.

    Only vectors with equal labels and lengths link.  Without links stay vectors
    that are NULL, empty, zero or hold NULL or non-finite components, and those
    without a label.  ``component_id`` is the smallest ``vec_id`` that links reach and
    ``kept`` marks that vector.  ``vec_id`` must be unique and not NULL.
    """
    checkpoint_root(embeddings.sparkSession)
    vectors = embeddings.select("vec_id", "label", "embedding")
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    usable = vectors.where(F.col("label").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))
    same = usable.groupBy("label", "embedding").agg(F.min("vec_id").alias("first"), F.count(F.lit(1)).alias("copies")).checkpoint()

    length = F.size("embedding").alias("length")
    tiles = same.groupBy("label", length).agg(F.ceil(F.count(F.lit(1)) / tile_rows).cast("int").alias("tiles"))
    dealt = same.select("label", length, F.col("first").alias("vec_id"), "copies", "embedding").join(
        tiles, ["label", "length"]).withColumn("tile", F.pmod(F.xxhash64("vec_id"), F.col("tiles")).cast("int"))
    paired = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))).select(
        "label", "length", F.least("tile", "other").alias("low"), F.greatest("tile", "other").alias("high"),
        "tile", "vec_id", "copies", "embedding")
    found = paired.groupBy("label", "length", "low", "high").applyInArrow(
        _tile_links(threshold), "vec_id long, n long, root long").checkpoint()

    roots = connected_components(found.select(F.col("vec_id").alias("a"), F.col("root").alias("b")))
    counts = found.groupBy("vec_id").agg(F.sum("n").alias("n"))
    groups = same.join(counts, F.col("first") == F.col("vec_id"), "left").drop("vec_id").join(
        roots, F.col("first") == F.col("id"), "left").select(
            "label", "embedding", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n"),
            F.coalesce("root", "first").alias("root"))
    labelled = usable.join(groups, ["label", "embedding"]).select("vec_id", "n", "root")
    component = F.coalesce("root", "vec_id")
    return vectors.select("vec_id").join(labelled, "vec_id", "left").select(
        "vec_id", F.coalesce("n", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        (component == F.col("vec_id")).alias("kept"))


def near_vectors(spark, sf_dir: str) -> DataFrame:
    """Links and groups of all embeddings."""
    return similar_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
