"""Structured Streaming jobs over replay files landing in a folder.

Stateful jobs keep their state in Spark's checkpointed state store.  Jobs whose result is a
table that keeps changing (running totals, open windows) write every micro-batch's updated rows
into a change log folder named by batch id, overwriting that batch's folder if it is replayed
after a failure, so each batch is committed once; the current table is the latest row per key.
"""
