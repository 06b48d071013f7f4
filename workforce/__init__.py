"""Workforce analytics on Spark.

Loads raw personnel extracts into a star schema stored as Parquet (an employee
dimension, a calendar dimension, a performance-score fact and a hire/exit
fact), checks the tables' declared constraints as Spark jobs, and answers fifty
questions about attrition, hiring cohorts, performance, pay, headcount and
engagement with DataFrame operators.

Layout:

* ``schemas``    -- the five declared tables and their constraints.
* ``functions``  -- column expressions shared by the jobs (flags, buckets,
  rounding, date arithmetic).
* ``operators``  -- reusable DataFrame operators (grouped means, counts and
  rates, trailing windows, skew-safe ranking and lag, stable fact keys).
* ``sources``    -- readers and writers: Parquet tables, CSV extracts.
* ``plans``      -- the jobs themselves: loads, quality checks, reports, the
  attrition model.
* ``streaming``  -- Structured Streaming versions of the retention load and the
  monthly exit counts.
* ``jobs``       -- every job as a function of ``(spark, root)``, where
  ``root`` is the folder holding the tables.
"""

__version__ = "0.1.0"
