"""kettlebell: a Spark-native star-schema warehouse for workout-session exports.

The package turns a flat, dirty export of workout sessions into a validated star schema
(one fact, six dimensions, one bridge) and reports on it.  Every step is a function from
DataFrames to DataFrames, so Catalyst plans the whole job and the work is spread over the
cluster:

* ``sources``   -- typed readers and writers (export, catalogues, stored warehouse, views)
* ``functions`` -- Column helpers: exact rounding, column rules, calendar arithmetic
* ``operators`` -- generic operators: distributed dense numbering, share allocation,
                   key lookup, band (range) join, repair of disallowed values,
                   latest-version resolution, skew-split joins, data-quality checks
* ``plans``     -- the warehouse model built on the operators: cleaning, load, KPI views,
                   analyses, approximate reports and learned models
* ``streaming`` -- Structured Streaming versions of ingest, validation and live reports
"""

__version__ = "0.1.0"
