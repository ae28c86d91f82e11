"""Consecutive ranks over a global sort without funnelling rows into one task.

A window ``row_number()`` with no partition moves every row to a single
task.  Here the rows are range-partitioned and sorted by Spark's distributed
sort; each row's position inside its sorted partition comes from
``monotonically_increasing_id`` (partition index in the upper bits, row
position in the lower 33), and each partition's offset is the number of rows
in the partitions before it.  The per-partition counts form a table with one
row per partition, so it is broadcast to the rows without a shuffle.

The sorted rows are checkpointed first, so positions and counts come from the
same materialised data even if a task is retried or an executor is lost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.session import checkpoint_root

_ROW_BITS = 33


def global_row_number(df: DataFrame, order: list[Column], name: str = "row_number",
                      kind: str = "int") -> DataFrame:
    """Add ``name``: the 1-based position of each row in ``order``, of type ``kind``.

    ``order`` should be a total order (end with a unique key) so that the
    ranks are repeatable.
    """
    checkpoint_root(df.sparkSession)
    positioned = (df.orderBy(*order)
                  .withColumn("_part", F.spark_partition_id())
                  .withColumn("_pos", F.monotonically_increasing_id()
                              - F.shiftleft(F.spark_partition_id().cast("long"), _ROW_BITS))
                  .checkpoint(eager=True))
    sizes = positioned.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    offsets = sizes.select(
        "_part",
        (F.sum("_rows").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"))
    # One row per partition of the sorted data: a bound that does not grow with the rows.
    ranked = positioned.join(F.broadcast(offsets), "_part", "inner")
    return ranked.select(
        *df.columns,
        (F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_pos") + 1).cast(kind).alias(name))
