"""Predefined queries over a directory of input tables, grouped by domain.

Each domain's `queries` module defines functions that take `(spark, data_dir)` and return a DataFrame.
Those that persist tables or run a streaming job write under `target`, or by default to a new directory
under `spark.checkpoint.dir`. If a query has a plain SQL equivalent, the SQL file is stored next to the
module and named after the function.
"""

# First day of the holdout week. Predictive queries train on earlier days and are evaluated on that week.
HOLDOUT_START = "2025-03-24"
