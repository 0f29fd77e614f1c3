"""killfeed: kill-feed analytics on Spark.

A game posts one chat line per kill. This package turns those chat messages
into kill events, keeps them free of repeats, maintains per-player totals,
K/D and streaks, and produces the clan, ranking and session reports of a
control panel and dashboard. Every step is a DataFrame transformation, so the
same operators run as batch jobs and inside Structured Streaming.

Layout:
  functions/  column expressions (snowflake time, K/D, kill-line grammar, text)
  sources/    table loading, envelope decoding, raw message flattening
  operators/  DataFrame -> DataFrame steps (lines, parsing, dedup, streaks)
  plans/      runnable jobs taking (spark, folder) and returning a DataFrame
  streaming/  checkpointed micro-batch jobs over the message stream
"""

__version__ = "0.1.0"
