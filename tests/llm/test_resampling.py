"""Importance resampling against a plain version."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from shelfwise.llm import resampling


def features(text: str | None, longest: int) -> tuple[list[str], list[str]]:
    words = re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return words, [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def plainly(texts: list[str | None], targets: list[str | None], percent: int, least: int, longest: int, buckets: int) -> dict:
    def counted(some):
        return Counter(zlib.crc32(f.encode()) % buckets for t in some for f in features(t, longest)[1])

    s, t = counted(texts), counted(targets)
    n_s, n_t = sum(s.values()), sum(t.values())
    found = {}
    for i, text in enumerate(texts):
        words, own = features(text, longest)
        gain = [math.floor(1000 * math.log((t[b] + 1) * (n_s + buckets) / ((s[b] + 1) * (n_t + buckets))))
                for b in (zlib.crc32(f.encode()) % buckets for f in own)]
        weight = sum(gain) // len(gain) if gain else 0
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        found[i] = [len(words), len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32))), None]
    order = sorted((i for i in found if found[i][0] >= least), key=lambda i: (-found[i][3], i))
    for rank, i in enumerate(order[:len(order) * percent // 100], 1):
        found[i][4] = rank
    return {i: tuple(v) for i, v in found.items()}


@pytest.mark.parametrize("percent,longest", [(10, 1), (37, 3), (100, 2), (0, 1)])
def test_draw_equals_plain_version(spark, percent, longest):
    rng = random.Random(percent)
    vocabulary = [f"Word{i}" for i in range(50)] + ["é-ß", "x" * 200, "12.5", "　", "a_b"]
    texts: list[str | None] = [None, "", "-- !", "short text"]
    texts += [" ".join(rng.choices(vocabulary, k=rng.choice((5, 20, 60)))) for _ in range(400)] + ["word1 " * 30_000]
    targets = [" ".join(rng.choices(vocabulary[:9], k=30)) for _ in range(9)] + [None]
    frame = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, score int")
    target = spark.createDataFrame([(t,) for t in targets], "text string")
    found = resampling.resample(frame, target, percent=percent, longest_run=longest, buckets=100)
    assert {r["doc_id"]: tuple(r)[1:] for r in found.collect()} == plainly(texts, targets, percent, 20, longest, 100)


def test_ties_repeated_rows_and_empty_tables(spark):
    rows = [(1, "a b c")] * 6 + [(None, "a b c")] * 4
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    found = resampling.resample(frame, frame.limit(0), percent=50, least_words=3).collect()
    assert sorted(r["rank"] for r in found if r["rank"]) == [1, 2, 3, 4, 5] and len(found) == 10
    assert resampling.resample(frame.limit(0), frame).count() == 0


def test_bracket_is_widened_until_it_holds_the_cutoff(spark):
    rng = random.Random(1)
    rows = [(rng.choice((0, 7, rng.randrange(10 ** 6))), i) for i in range(3000)]
    frame = spark.createDataFrame(rows, "score long, doc_id long")
    ordered = sorted(rows, key=lambda r: (-r[0], r[1]))
    for k in (1, 2, 700, 1500, 3000):
        assert resampling.cutoff(frame, k, margin=1e-9) == ordered[k - 1]
    assert resampling.cutoff(frame, 0) is None
