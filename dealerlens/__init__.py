"""Dealer sales and incentive analytics on Spark.

The package turns five dealer-network tables (sale lines, parts catalog,
dealer master, monthly objectives and monthly market penetration) into the
monthly sales, tier, commission, bonus, eligibility, payout and growth
reports, plus the ingest, data-quality, layout and streaming jobs around them.

Layout:

* ``sources``   -- table schemas, readers, ingest/curation jobs and writers.
* ``functions`` -- column-level building blocks: month handling, tolerant
  number parsing and the incentive plan's business rules.
* ``operators`` -- reusable DataFrame operators: catalog fan-out, the shared
  dealer-month aggregate, ranking, totals and approximate summaries.
* ``plans``     -- the reports and analyses themselves, one function each.
* ``streaming`` -- Structured Streaming versions of the incremental jobs.
* ``jobs``      -- one ``(spark, tables_dir)`` entry point per report.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
