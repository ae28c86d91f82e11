"""The rating fact as a catalog table in parts, of which a change rewrites only some.

A part holds the ratings whose user and book hash to its number, which is also their
bucket, so that checks and changes read a part in place and don't move its ratings.  A new version of
the table is an ordinary partitioned table whose partitions are the unchanged folders
of the version before and new folders for the changed parts.  Readers use a view, which
is switched to the new version in one step after its new parts have passed the checks,
so a failed change leaves the old version in place and readable.
"""

from __future__ import annotations

import posixpath
import re
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators.constraints import enforce, fact_violations
from shelfwise.schemas import FACT_KEY, FACT_RATINGS


def _folders(written: DataFrame) -> dict[int, str]:
    """Where each part that was written lies."""
    return {int(re.search(r"part=(\d+)/", file)[1]): posixpath.dirname(file) for file in written.inputFiles()}


class PartedFact:
    """The fact in ``root``, readable as the view ``<namespace>.fact_rating``."""

    def __init__(self, spark: SparkSession, root: str, parts: int, namespace: str | None = None):
        self.spark, self.root, self.parts = spark, root.rstrip("/"), parts
        self.namespace = namespace or f"parts_{uuid.uuid4().hex[:10]}"
        self.view = f"{self.namespace}.fact_rating"
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.namespace} LOCATION '{self.root}/catalog'")

    def part(self) -> Column:
        """The number of the part that a rating belongs to."""
        return F.pmod(F.hash(*(F.col(c).cast("long") for c in FACT_KEY)), F.lit(self.parts)).cast("int")

    def folders(self) -> dict[int, str]:
        """Where each part of the current version lies; parts without ratings have no folder."""
        if not self.spark.catalog.tableExists(self.view):
            return {}
        folders = {posixpath.dirname(path) for path in self.spark.table(self.view).inputFiles()}
        return {int(re.search(r"part=(\d+)$", folder)[1]): folder for folder in folders}

    def read(self) -> DataFrame:
        """The current version."""
        return self.spark.table(self.view).select(*FACT_RATINGS.fieldNames())

    def replace(self, fact: DataFrame, *further: str) -> DataFrame:
        """Publish ``fact`` as a whole new version; dealing it by pair into ``parts`` before saves moving it here.

        Returns what was written, with the ``further`` columns, which readers of the view don't see.
        """
        written = self._write(fact, *further)
        self._publish({}, _folders(written))
        return written

    def change(self, changes: DataFrame) -> list[int]:
        """Store the ratings in ``changes``, remove those that are NULL there, and return the parts rewritten.

        ``changes`` holds one row per user and book.
        """
        changes = changes.withColumn("part", self.part())
        touched = sorted(r["part"] for r in changes.select("part").distinct().collect())
        if not touched:
            return []
        old = self.spark.table(self.view).where(F.col("part").isin(touched)).select(*FACT_RATINGS.fieldNames())
        dealt = changes.select(*FACT_RATINGS.fieldNames()).repartition(self.parts, *FACT_KEY)
        kept = old.join(dealt.select(*FACT_KEY), list(FACT_KEY), "left_anti")
        written = _folders(self._write(kept.unionByName(dealt.where("rating is not null"))))
        self._publish({part: folder for part, folder in self.folders().items() if part not in touched}, written)
        return touched

    def _write(self, fact: DataFrame, *further: str) -> DataFrame:
        """Write the parts of ``fact`` to a new folder, check them and return them."""
        name = f"parts_{uuid.uuid4().hex[:12]}"
        (fact.select(*(F.col(f.name).cast(f.dataType) for f in FACT_RATINGS), *further).withColumn("part", self.part())
         .write.partitionBy("part").bucketBy(self.parts, *FACT_KEY).option("path", f"{self.root}/{name}").saveAsTable(f"{self.namespace}.{name}"))
        written = self.spark.table(f"{self.namespace}.{name}")
        # Equal pairs are in one part, so checking the new parts checks the whole table.
        enforce(fact_violations(written, dealt=True), "fact_rating")
        return written

    def _publish(self, kept: dict[int, str], written: dict[int, str]) -> None:
        name = f"{self.namespace}.fact_{uuid.uuid4().hex[:12]}"
        self.spark.sql(f"CREATE TABLE {name} (user_id BIGINT, book_id BIGINT, rating SMALLINT, part INT) USING parquet "
                       f"PARTITIONED BY (part) CLUSTERED BY ({', '.join(FACT_KEY)}) INTO {self.parts} BUCKETS LOCATION '{self.root}/{name}'")
        places = " ".join(f"PARTITION (part={part}) LOCATION '{folder}'" for part, folder in sorted((kept | written).items()))
        if places:
            self.spark.sql(f"ALTER TABLE {name} ADD {places}")
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.view} AS SELECT * FROM {name}")
