"""Structured Streaming jobs over trip message topics.

Each job is one streaming plan: source, record parsing, enrichment and, where
needed, a stateful aggregation.  Only the final write sits in ``foreachBatch``,
and every write is keyed by the micro-batch id so a replay after a failure
replaces its own output.  Each query has its own checkpoint folder, so a stopped
job resumes from its last committed offsets without losing or repeating output.
"""
