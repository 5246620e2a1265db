"""Spark-native analytics for an online gallery of young artists.

The package checks incoming submissions and profiles against quality rules,
refines them through Bronze, Silver and Gold tables with recorded lineage,
builds per-artist features with point-in-time lookup, computes sliding-window
room occupancy from the visitor event stream and answers metric, drill-down
and dashboard queries. Everything is expressed with DataFrames, Spark SQL
and Structured Streaming so that Catalyst plans the work.

Layout:

* ``sources``   -- reads and writes at the edges (Raw, CSV, JSON, messages, tables)
* ``functions`` -- column expressions (timestamp parsing, keys, derived flags)
* ``operators`` -- reusable DataFrame operators (latest-per-key, rule suites,
                   hopping windows, as-of join, metric models, conditional insert)
* ``plans``     -- the batch jobs that compose them
* ``streaming`` -- Structured Streaming jobs
"""

__version__ = "0.1.0"
