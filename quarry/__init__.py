"""quarry: warehouse ETL jobs written as composable Spark DataFrame functions.

Subpackages:

* ``quarry.sources``   -- readers, writers, catalog publishing and JDBC connectors
* ``quarry.functions`` -- column expressions (dates, money, JSON fields, hash draws)
* ``quarry.operators`` -- table operators (dense keys, SCD2, quality checks, top-k, sampling)
* ``quarry.plans``     -- end-to-end jobs over the warehouse tables
* ``quarry.streaming`` -- Structured Streaming versions of the recurring jobs

Every operator takes and returns DataFrames and is built from Spark's own
expressions, so Catalyst plans, prunes and pushes down the whole job.
"""

__version__ = "0.1.0"
