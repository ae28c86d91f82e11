"""File helpers: marker files are created once and never overwritten."""

from __future__ import annotations

import os

import pytest

from shelfwise.sources.files import child_dirs, create_new_file, exists, first_file, first_line, qualified


def test_create_new_file_never_overwrites(spark, work_dir):
    path = os.path.join(work_dir, "markers", "0001")
    assert create_new_file(spark, path, "first\n")
    assert not create_new_file(spark, path, "second\n")
    assert open(path, encoding="utf-8").read() == "first\n"
    assert exists(spark, path) and not exists(spark, path + "-missing")


def test_listing_and_first_line(spark, work_dir):
    for name in ("b", "a", "_skipped"):
        os.makedirs(os.path.join(work_dir, "data", name))
    with open(os.path.join(work_dir, "data", "a", "part-1.csv"), "w", encoding="utf-8") as fh:
        fh.write("x,y\r\n1,2\n")
    with open(os.path.join(work_dir, "data", "a", "_SUCCESS"), "w", encoding="utf-8") as fh:
        fh.write("")
    names = [d.rstrip("/").split("/")[-1] for d in child_dirs(spark, os.path.join(work_dir, "data"))]
    assert names == ["a", "b"]
    first = first_file(spark, os.path.join(work_dir, "data", "a"))
    assert first.endswith("part-1.csv") and first_line(spark, first) == "x,y"
    assert first_file(spark, os.path.join(work_dir, "data", "b")) is None
    assert qualified(spark, os.path.join(work_dir, "data")) == qualified(spark, "file:" + os.path.join(work_dir, "data/"))


def test_a_stop_while_writing_leaves_the_path_free(spark, work_dir, monkeypatch):
    path = os.path.join(work_dir, "markers", "0002")

    class Stopped(str):
        def encode(self, *args):
            raise KeyboardInterrupt

    with pytest.raises(KeyboardInterrupt):
        create_new_file(spark, path, Stopped("lost"))
    assert not exists(spark, path)
    assert create_new_file(spark, path, "kept")
    assert spark.read.text(os.path.dirname(path)).first()[0] == "kept"
