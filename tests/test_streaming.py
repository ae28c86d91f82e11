"""Streaming ingestion: a restarted stream neither loses nor double-counts lines."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from shelfwise.operators.merge import apply_rating_deliveries
from shelfwise.operators.cleaning import rating_load_counts, stage_rating_lines
from shelfwise.sources.tables import fact_ratings, rating_deliveries
from shelfwise.streaming import ratings_stream as rs
from tests.conftest import data_root
from tests.oracle import rows_of


def test_restart_continues_from_checkpoint(spark, work_dir):
    tables = os.path.join(data_root(), "sf0.001")
    lines = rating_deliveries(spark, tables)
    landing, ckpt_counts, out_counts = f"{work_dir}/landing", f"{work_dir}/ck1", f"{work_dir}/out1"
    ckpt_fact, out_fact = f"{work_dir}/ck2", f"{work_dir}/out2"
    # delivery 3 lands before delivery 1, and the stream restarts in between
    lines.where(F.col("delivery") == 3).write.parquet(landing)
    for start, out, ckpt in ((rs.start_delivery_counters, out_counts, ckpt_counts),
                             (rs.start_fact_upserts, out_fact, ckpt_fact)):
        start(rs.rating_line_stream(spark, landing, 1), out, ckpt, available_now=True).awaitTermination()
    lines.where(F.col("delivery") != 3).write.mode("append").parquet(landing)
    for start, out, ckpt in ((rs.start_delivery_counters, out_counts, ckpt_counts),
                             (rs.start_fact_upserts, out_fact, ckpt_fact)):
        start(rs.rating_line_stream(spark, landing, 1), out, ckpt, available_now=True).awaitTermination()

    counts = sorted(rows_of(rs.read_delivery_counters(spark, out_counts)))
    assert counts == sorted(rows_of(rating_load_counts(lines)))
    fact = sorted(rows_of(rs.read_streamed_fact(spark, fact_ratings(spark, tables), out_fact)))
    expected = sorted(rows_of(apply_rating_deliveries(fact_ratings(spark, tables), stage_rating_lines(lines))))
    assert fact == expected


def test_compaction_keeps_the_result(spark, work_dir):
    tables = os.path.join(data_root(), "sf0.001")
    lines = rating_deliveries(spark, tables)
    base = fact_ratings(spark, tables)
    landing, out, ckpt = f"{work_dir}/landing", f"{work_dir}/out", f"{work_dir}/ck"
    expected = sorted(rows_of(apply_rating_deliveries(base, stage_rating_lines(lines))))
    # the newest delivery arrives and is compacted first; older ones arrive afterwards
    lines.where(F.col("delivery") == 3).write.parquet(landing)
    rs.start_fact_upserts(rs.rating_line_stream(spark, landing, 1), out, ckpt, available_now=True).awaitTermination()
    first = rs.compact_streamed_fact(spark, base, out)
    lines.where(F.col("delivery") != 3).write.mode("append").parquet(landing)
    rs.start_fact_upserts(rs.rating_line_stream(spark, landing, 1), out, ckpt, available_now=True).awaitTermination()
    assert sorted(rows_of(rs.read_streamed_fact(spark, base, out))) == expected
    assert rs.compact_streamed_fact(spark, base, out) > first
    assert sorted(rows_of(rs.read_streamed_fact(spark, base, out))) == expected
