"""The warehouse: ordinary catalog tables, and views that say which of them are current.

Every load writes a whole new table and checks it.  Only then is the view that readers
use switched to it, in one catalog statement, so a load that fails at any point leaves
the table before it current and readable.  Staging works alike: each run stages into
a new, empty table.  Nothing is overwritten or deleted; ``SHOW TABLES`` lists old tables
for an operator to drop.

``applied_deliveries`` holds, for every table written, the deliveries it includes.  A
restarted load reads there what the current table has and continues after it.  The
catalog must outlive the session for that, as a Hive metastore does.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from shelfwise.operators.constraints import ConstraintViolation
from shelfwise.schemas import DIM_BOOKS, FACT_RATINGS, STAGED_CATALOG

STAGED_RATINGS = StructType([
    StructField("delivery", IntegerType()),
    StructField("user_id", LongType()),
    StructField("book_id", LongType()),
    StructField("rating", FACT_RATINGS["rating"].dataType),
])

PUBLISHED_TABLES = {"books": DIM_BOOKS, "fact_rating": FACT_RATINGS}
STAGING_TABLES = {"books_stg": STAGED_CATALOG, "ratings_stg": STAGED_RATINGS}
# Published tables that may be written bucketed, and on which columns.
BUCKET_KEYS = {"fact_rating": ("user_id", "book_id")}


class Warehouse:
    """A warehouse in a catalog namespace, its data under ``root``; ``seeds`` give each table's first content."""

    def __init__(self, spark: SparkSession, root: str, namespace: str = "dwh",
                 seeds: dict[str, str] | None = None, fact_buckets: int | None = None):
        """``fact_buckets``: write the fact bucketed by (user_id, book_id) into this many
        buckets, so that the next merge reads it without shuffling it; None writes it
        unbucketed.  Spark keeps a bucketed side in place only when it has at least as many
        buckets as ``spark.sql.shuffle.partitions``."""
        self.spark = spark
        self.root = root.rstrip("/")
        self.namespace = namespace
        self.seeds = dict(seeds or {})
        self.buckets = {"fact_rating": fact_buckets} if fact_buckets else {}

    def create(self) -> DataFrame:
        """Create the namespace and its tables if absent; returns ``table`` and ``kind`` of each."""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.namespace} LOCATION '{self.root}/catalog'")
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.namespace}.applied_deliveries (table STRING, delivery INT) "
                       f"USING parquet LOCATION '{self.root}/applied_deliveries'")
        for name, schema in {**PUBLISHED_TABLES, **STAGING_TABLES}.items():
            if not self.spark.catalog.tableExists(f"{self.namespace}.{name}"):
                columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
                table = self._new_table(name)
                self.spark.sql(f"CREATE TABLE {table} ({columns}) USING parquet LOCATION '{self.seeds.get(name, self._path(table))}'")
                self._switch(name, table)
        rows = [(n, "published") for n in PUBLISHED_TABLES] + [(n, "staging") for n in STAGING_TABLES]
        return self.spark.createDataFrame(rows, "table string, kind string")

    def current(self, name: str) -> DataFrame:
        """The current content of a published or staging table."""
        return self.spark.table(f"{self.namespace}.{name}")

    def is_bucketed(self, name: str) -> bool:
        """Whether the current table of ``name`` is bucketed on its key."""
        return any(c.isBucket for c in self.spark.catalog.listColumns(self._current_table(name)))

    def published_deliveries(self, name: str) -> list[int]:
        """The deliveries that the current table of ``name`` includes."""
        if not self.spark.catalog.tableExists(f"{self.namespace}.{name}"):
            return []
        applied = self.spark.table(f"{self.namespace}.applied_deliveries").where(F.col("table") == self._current_table(name))
        return sorted(r["delivery"] for r in applied.select("delivery").distinct().collect())

    def stage(self, name: str, rows: DataFrame) -> DataFrame:
        """Write ``rows`` to a new staging table, make it the current one and return it.

        The table has no partitions, for which Spark would sort each file's lines in memory.
        """
        table = self._new_table(name)
        rows.select(*STAGING_TABLES[name].fieldNames()).write.option("path", self._path(table)).saveAsTable(table)
        self._switch(name, table)
        return self.current(name).select(*rows.columns)

    def publish(self, name: str, rows: DataFrame, deliveries: list[int], key: tuple[str, ...],
                not_null: tuple[str, ...] = (), checks: dict[str, Column] | None = None) -> int:
        """Write ``rows`` as a new table, check it, make it the current one and return its number of rows.

        NULLs in ``not_null`` columns and rows failing a predicate of ``checks`` are counted
        during the write; repeated keys from the written files, reading only the key, and
        without a shuffle if the table is bucketed on it.  If any count is above zero,
        ``ConstraintViolation`` is raised and the table before stays current.
        ``deliveries`` are those that the new table includes besides the current one's.
        """
        table = self._new_table(name)
        seen = Observation(table)
        rules = {f"{c}_not_null": F.col(c).isNull() for c in not_null} | {n: ~c for n, c in (checks or {}).items()}
        observed = rows.observe(seen, F.count(F.lit(1)).alias("rows"), *(F.count_if(c).alias(n) for n, c in rules.items()))
        writer = observed.select(*PUBLISHED_TABLES[name].fieldNames()).write.option("path", self._path(table))
        if self.buckets.get(name):
            writer = writer.bucketBy(self.buckets[name], *BUCKET_KEYS[name])
        writer.saveAsTable(table)
        violations = {n: int(seen.get[n] or 0) for n in rules}
        keyed = self.spark.table(table).dropna(subset=list(key))
        violations[f"unique_{'_'.join(key)}"] = keyed.groupBy(*key).count().where("count > 1").count()
        if any(violations.values()):
            raise ConstraintViolation(name, violations)
        included = sorted({*self.published_deliveries(name), *deliveries})
        self.spark.createDataFrame([(table, d) for d in included], "table string, delivery int").write.insertInto(
            f"{self.namespace}.applied_deliveries")
        self._switch(name, table)
        return int(seen.get["rows"] or 0)

    def _new_table(self, name: str) -> str:
        return f"{self.namespace}.{name}_{uuid.uuid4().hex[:12]}"

    def _path(self, table: str) -> str:
        return f"{self.root}/tables/{table.split('.')[-1]}"

    def _current_table(self, name: str) -> str:
        return self.spark.sql(f"SHOW TBLPROPERTIES {self.namespace}.{name} ('table')").first()["value"]

    def _switch(self, name: str, table: str) -> None:
        """Let readers of ``name`` see ``table`` from now on."""
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.namespace}.{name} TBLPROPERTIES ('table' = '{table}') AS SELECT * FROM {table}")
