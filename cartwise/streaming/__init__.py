"""Structured Streaming forms of ingestion, the reports and the stock ledger.

Every job takes a streaming DataFrame (from ``sources``: Kafka topics or a
folder of files) and output and checkpoint folders, and returns the started
``StreamingQuery``. Running state lives in Spark's checkpointed state store
(aggregates) or in a table versioned by batch id (the stock ledger), so a
restart resumes where the stream stopped; outputs are written per batch id or
replaced whole, so a re-executed batch changes nothing.
"""
