"""Repeated passages against a plain count of all windows."""

from __future__ import annotations

import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from shelfwise.llm import repeats
from shelfwise.llm.words import text_bytes, word_spans


def plainly(texts: list[str | None], window: int) -> list[tuple[int, int, str]]:
    """Words, removed words and the rest of each text, by counting every window."""
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    counts = Counter(tuple(w[i:i + window]) for w in words for i in range(len(w) - window + 1))
    found = []
    for own in words:
        gone = set()
        for i in range(len(own) - window + 1):
            if counts[tuple(own[i:i + window])] > 1:
                gone.update(range(i, i + window))
        kept = [w for i, w in enumerate(own) if i not in gone]
        found.append((len(own), len(own) - len(kept), " ".join(kept)))
    return found


@pytest.mark.parametrize("window", [1, 2, 7, 35])
def test_repeats_equal_counting_windows(spark, window):
    rng = random.Random(window)
    vocabulary = ["a", "A", "b", "é", "bridge", "Bridge", "x" * 70_000] if window < 35 else [f"w{i}" for i in range(60)]
    passage = [rng.choice(vocabulary[:6]) for _ in range(window + 9)]
    texts: list[str | None] = [None, "", " \t\n", "a", "one  two\x0bthree"]
    for i in range(60):
        own = [rng.choice(vocabulary[:6] if rng.random() < .999 else vocabulary) for _ in range(rng.choice((2, 8, 40, 90)))]
        if i % 3 == 0:
            at = rng.randrange(len(own))
            own[at:at] = passage[rng.randrange(5):]
        texts.append(" ".join(own))
    texts += [texts[9], texts[9], texts[10] + " more", " ".join(passage * 3)]
    frame = spark.createDataFrame([(i, t, "x", 0) for i, t in enumerate(texts)], "doc_id long, text string, text_key string, position int")
    found = {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept_text"]) for r in repeats.without_repeats(frame, window).collect()}
    assert [found[i] for i in range(len(texts))] == plainly(texts, window)


def test_repeated_rows_and_rows_without_an_id_are_copies(spark):
    text = " ".join(f"w{i}" for i in range(40))
    rows = [(None, text), (None, text), (1, text + " more"), (2, "other words"), (2, "other words"), (None, None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    found = repeats.without_repeats(frame).collect()
    assert sorted((r["n_words"], r["n_removed"]) for r in found) == [(0, 0), (2, 0), (2, 0), (40, 40), (40, 40), (41, 40)]
    assert repeats.without_repeats(frame.limit(0)).count() == 0


def test_one_window_shared_by_most_documents_is_dealt_to_many_tasks(spark):
    shared = " ".join(f"w{i}" for i in range(35))
    texts = [f"start{i} {shared} end{i}" for i in range(3000)]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    found = repeats.without_repeats(frame).collect()
    assert {(r["n_removed"], r["kept_text"]) for r in found} == {(35, f"start{i} end{i}") for i in range(3000)}


def test_run_hashes_follow_the_words():
    data, bounds = text_bytes(pa.array(["a b c d e f g a b c d e f G"]))
    hashes = repeats.exact_hashes(data, *word_spans(data, bounds))
    for n in (1, 2, 3, 5, 6, 7):
        runs = repeats.run_hashes(hashes, n)
        assert len(runs) == 15 - n and (runs[0] == runs[7]) == (n < 7)
    assert len(repeats.run_hashes(hashes, 20)) == 0
