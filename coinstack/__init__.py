"""coinstack: a Spark-native pipeline for daily crypto-asset market snapshots.

Raw feed responses land in a date-partitioned bronze layer, are cleaned into a
keyed silver table with validated, idempotent upserts, and are turned into a
gold table of per-coin returns and moving averages.  Every step is a Spark
DataFrame job, so the same code runs on a laptop or on a large cluster.

Subpackages:

* ``functions``  column expressions (JSON value kinds, measure coercion, URLs)
* ``operators``  DataFrame -> DataFrame building blocks (cleaning, merges,
  window metrics, market reports, sketches)
* ``sources``    table readers and writers, bronze layout, replay files, REST
* ``plans``      end-to-end jobs (bronze to silver, silver to gold, backfills)
* ``streaming``  Structured Streaming variants of the jobs
"""

__version__ = "0.1.0"
