"""shelfwise: a Spark warehouse for a book catalogue and its user ratings.

The package loads catalogue and ratings deliveries into a small star schema
(a book dimension and a rating fact), merges them with repeatable upserts,
checks data quality and produces rankings, leaderboards, distributions and
chart-ready tables.  Every operator is a DataFrame transformation, so the
same code runs on a laptop and on a cluster.

Subpackages:

* ``functions``  column expressions: exact rounding, text clean-up, labels.
* ``sources``    table and CSV readers; the warehouse layout.
* ``operators``  transformations: cleaning, merges, checks and reports.
* ``plans``      load pipelines and the named jobs that read whole tables.
* ``streaming``  Structured Streaming ingestion of rating deliveries.
"""

__version__ = "0.1.0"
