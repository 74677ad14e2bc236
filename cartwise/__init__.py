"""cartwise: retail order analytics on Apache Spark.

The package turns a shop's raw sales workbook into a product catalogue and
shipping tariffs, ingests order and restock events from two topics into
append-only logs, runs the per-product stock rule over orders, and keeps the
sixteen dashboard reports (sales, revenue, profit, clients, shipping, payment
and inventory) current, in batch and as Structured Streaming queries.

Layout:

* ``sources``   -- reading and writing tables, CSV files, workbooks, topics
* ``functions`` -- column expressions (order time, money, JSON events)
* ``operators`` -- reusable DataFrame operators (counts, top-k, first/last by
  arrival, mergeable order measures, the stock ledger)
* ``plans``     -- the reports and jobs, as functions from DataFrames to a
  DataFrame
* ``streaming`` -- the streaming forms of ingestion, reports and the ledger
* ``jobs``      -- each job as a function of (spark, data_dir)
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
