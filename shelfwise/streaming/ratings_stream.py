"""Rating deliveries as a stream of arriving Parquet files.

Three streaming jobs share one source (files landing in a folder):

* delivery counters: lines read, NULL drops, range drops and staged lines per
  delivery, a streaming aggregation whose state holds one row per delivery;
* book counts: valid lines and their rating sum per book, a streaming
  aggregation whose state holds one row per book;
* fact upserts: each micro-batch reduces its valid lines to one packed
  (delivery, rating) code per pair and writes them under its batch id.  The
  fact is the stored fact merged with every written batch by taking the
  largest code per pair.  ``max`` ignores arrival order, so lines may come in
  any order and an older delivery may arrive after a newer one, and the merge
  needs no state store as large as the fact.  ``compact_streamed_fact`` folds
  the committed batches into a snapshot of per-pair codes, so that reads
  merge one snapshot with the batches committed since.

Every sink writes a micro-batch to a new folder
(``data/batch_id=N/attempt=<id>``) and then creates the marker
``_committed/N`` naming that attempt; a marker is never overwritten.  Progress
is checkpointed, so after a restart Spark replays only batches it had not
finished; a replayed batch whose marker already exists is skipped, and
readers take only committed attempts.  So a restarted query neither loses
nor double-counts lines, and nothing is deleted.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfwise.functions.exact import half_up_div, scaled_to_decimal
from shelfwise.operators.cleaning import NULL_REASON, RANGE_REASON, drop_reason, is_valid_rating_line
from shelfwise.operators.merge import STORED, _pack, _unpack_rating, dealt_by_pair
from shelfwise.schemas import FACT_KEY, RATING_DELIVERIES
from shelfwise.sources.files import create_new_file, exists


def rating_line_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Rating lines from Parquet files arriving in ``landing_dir``."""
    reader = spark.readStream.schema(RATING_DELIVERIES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def _batch_writer(out_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        """Write one micro-batch to a new attempt folder, then mark the batch committed."""
        spark = batch.sparkSession
        marker = f"{out_dir}/_committed/{batch_id:012d}"
        if exists(spark, marker):
            return
        attempt = "a" + uuid.uuid4().hex[:12]
        batch.write.mode("errorifexists").parquet(f"{out_dir}/data/batch_id={batch_id}/attempt={attempt}")
        create_new_file(spark, marker, attempt)
    return write


def committed_batches(spark: SparkSession, out_dir: str, after: int = -1) -> DataFrame:
    """Rows of the committed micro-batches numbered above ``after``, with their ``batch_id``.

    Markers are named by batch id, so only the markers of newer batches are
    read; the data folders of other batches and attempts are pruned away.
    """
    markers = (spark.read.text(f"{out_dir}/_committed")
               .select(F.col("_metadata.file_name").cast("long").alias("batch_id"), F.trim("value").alias("attempt"))
               .where(F.col("batch_id") > after))
    attempts = [r["attempt"] for r in markers.collect()]
    rows = spark.read.parquet(f"{out_dir}/data")
    return rows.where((F.col("batch_id") > after) & F.col("attempt").isin(attempts)).drop("attempt")


def _start(df: DataFrame, out_dir: str, checkpoint_dir: str, output_mode: str, available_now: bool,
           processing_time: str | None) -> StreamingQuery:
    writer = (df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint_dir)
              .foreachBatch(_batch_writer(out_dir)))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def _latest_per_key(spark: SparkSession, out_dir: str, keys: list[str]) -> DataFrame:
    """The newest row per key across the batch folders (updates are running totals)."""
    rows = committed_batches(spark, out_dir)
    newest = Window.partitionBy(*keys).orderBy(F.col("batch_id").desc())
    return rows.withColumn("_rank", F.row_number().over(newest)).where(F.col("_rank") == 1).drop("_rank", "batch_id")


# -- delivery counters ---------------------------------------------------------

def delivery_counters(lines: DataFrame) -> DataFrame:

    """Per delivery: lines read, NULL drops, range drops and staged lines."""
    reason = drop_reason()
    return lines.groupBy("delivery").agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(reason == NULL_REASON).alias("dropped_nulls"),
        F.count_if(reason == RANGE_REASON).alias("dropped_out_of_range"),
        F.count_if(reason.isNull()).alias("rows_staged"))


def start_delivery_counters(lines: DataFrame, out_dir: str, checkpoint_dir: str, available_now: bool = False,
                            processing_time: str | None = None) -> StreamingQuery:


    """Start the per-delivery counters stream writing to ``out_dir``."""
    return _start(delivery_counters(lines), out_dir, checkpoint_dir, "update", available_now, processing_time)


def read_delivery_counters(spark: SparkSession, out_dir: str) -> DataFrame:


    """Latest committed counters per delivery."""
    return _latest_per_key(spark, out_dir, ["delivery"]).select(
        F.col("delivery").cast("int"), "rows_read", "dropped_nulls", "dropped_out_of_range", "rows_staged")


# -- per-book counts -----------------------------------------------------------

def book_rating_counts(lines: DataFrame) -> DataFrame:

    """Per book: valid lines and the sum of their ratings."""
    valid = lines.where(is_valid_rating_line())
    return valid.groupBy("book_id").agg(F.count(F.lit(1)).alias("valid_lines"),
                                        F.sum(F.col("rating").cast("long")).alias("rating_sum"))


def start_book_rating_counts(lines: DataFrame, out_dir: str, checkpoint_dir: str, available_now: bool = False,
                             processing_time: str | None = None) -> StreamingQuery:


    """Start the per-book counts stream writing to ``out_dir``."""
    return _start(book_rating_counts(lines), out_dir, checkpoint_dir, "update", available_now, processing_time)


def read_book_rating_counts(spark: SparkSession, out_dir: str) -> DataFrame:


    """Latest committed count and two-place mean per book."""
    latest = _latest_per_key(spark, out_dir, ["book_id"])
    return latest.select(
        "book_id", "valid_lines",
        scaled_to_decimal(half_up_div(F.col("rating_sum") * 100, F.col("valid_lines")), 2, 4).alias("avg_rating"))


# -- fact upserts ----------------------------------------------------------------

def pair_codes(lines: DataFrame) -> DataFrame:
    """Valid lines reduced to the largest packed (delivery, rating) code per pair."""
    valid = dealt_by_pair(lines.where(is_valid_rating_line()))
    return valid.groupBy(*FACT_KEY).agg(F.max(_pack(F.col("delivery"), F.col("rating"))).alias("code"))


def start_fact_upserts(lines: DataFrame, out_dir: str, checkpoint_dir: str, available_now: bool = False,
                       processing_time: str | None = None) -> StreamingQuery:
    """Stream each micro-batch's per-pair codes into ``out_dir`` (stateless, append)."""
    writer = (lines.writeStream.option("checkpointLocation", checkpoint_dir)
              .foreachBatch(lambda batch, batch_id: _batch_writer(out_dir)(pair_codes(batch), batch_id)))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def _snapshots(spark: SparkSession, out_dir: str) -> list[tuple[int, str]]:
    """Compacted snapshots as (last batch folded in, path), oldest first."""
    if not exists(spark, f"{out_dir}/_snapshots"):
        return []
    rows = spark.read.text(f"{out_dir}/_snapshots").collect()
    entries = [json.loads(r[0]) for r in rows]
    return sorted((int(e["upto"]), e["path"]) for e in entries)


def _stream_codes(spark: SparkSession, base_fact: DataFrame, out_dir: str) -> tuple[DataFrame, int]:
    """Per-pair codes from the latest compacted snapshot (or the stored fact) and newer batches."""
    snapshots = _snapshots(spark, out_dir)
    if snapshots:
        upto, path = snapshots[-1]
        base = spark.read.parquet(path).select(*FACT_KEY, "code")
    else:
        upto = -1
        base = base_fact.select(*FACT_KEY, _pack(F.lit(STORED), F.col("rating")).alias("code"))
    newer = (committed_batches(spark, out_dir, after=upto) if exists(spark, f"{out_dir}/_committed")
             else spark.createDataFrame([], "user_id long, book_id long, code long, batch_id int"))
    last = newer.agg(F.max("batch_id")).first()[0]
    codes = (base.unionByName(newer.select(*FACT_KEY, "code"))
             .groupBy(*FACT_KEY).agg(F.max("code").alias("code")))
    return codes, (upto if last is None else int(last))


def read_streamed_fact(spark: SparkSession, base_fact: DataFrame, out_dir: str) -> DataFrame:
    """The stored fact with every streamed batch applied: largest code per pair wins.

    Reads the latest compacted snapshot plus the batches committed after it.
    """
    codes, _ = _stream_codes(spark, base_fact, out_dir)
    return codes.select(*FACT_KEY, _unpack_rating(F.col("code")).alias("rating"))


def compact_streamed_fact(spark: SparkSession, base_fact: DataFrame, out_dir: str) -> int:
    """Fold every committed batch into a new snapshot of per-pair codes; return the last batch folded.

    The snapshot keeps each pair's packed (delivery, rating) code, not just
    its rating, so a delivery that arrives later with a lower number still
    loses to the one already folded in.  It is written to a new folder and
    announced by a marker file; earlier snapshots and batches stay in place.
    """
    codes, upto = _stream_codes(spark, base_fact, out_dir)
    path = f"{out_dir}/snapshots/upto={upto}-{uuid.uuid4().hex[:12]}"
    codes.write.mode("errorifexists").parquet(path)
    create_new_file(spark, f"{out_dir}/_snapshots/{upto:012d}-{uuid.uuid4().hex[:6]}.json",
                    json.dumps({"upto": upto, "path": path}) + "\n")
    return upto
