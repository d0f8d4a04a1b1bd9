"""encore: batch and streaming analytics for music-listening data on Spark.

The library cleans raw listening tables whose numbers arrive as messy text,
computes per-artist, per-listener, per-playlist and per-genre summaries, and
merges them into keyed summary tables with key checks and an all-or-nothing
publish step.  Everything runs as Spark DataFrame jobs.

Layout:
  functions/  column expressions (number cleaning, genre splitting, UTC time buckets)
  sources/    table reading, CSV staging, raw ingestion, the versioned summary store
  operators/  DataFrame-to-DataFrame transforms (summaries, joins, load steps, sessions)
  plans/      runnable jobs that take (spark, source_root) and compose the operators
  streaming/  Structured Streaming jobs over landed replay files
"""

__version__ = "0.1.0"
