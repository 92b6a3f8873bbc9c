"""squadflow: roster analytics as composable Spark DataFrame jobs.

The package cleans a raw player file, answers ranking questions about clubs,
positions and skills, replays daily change files into a current roster and a
type-2 history, and publishes typed extracts over JDBC.  Every job is a plain
function over DataFrames built from Spark's own expressions, so the same code
runs in local mode and on a cluster.

Layout:

* ``sources``    -- reading and writing Parquet, CSV and JDBC tables.
* ``functions``  -- column expressions: money, dates, body measures, codes.
* ``operators``  -- table operators that know nothing about football:
  cleaning, aggregates, ranking, incremental loads, graphs, neighbours,
  sketches and model fitting.
* ``plans``      -- the roster jobs composed from the operators, each callable
  as ``job(spark, folder)`` over a folder of Parquet tables.
* ``streaming``  -- Structured Streaming jobs over the change files.
"""

__version__ = "0.1.0"
