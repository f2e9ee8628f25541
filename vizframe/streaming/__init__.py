"""Streaming and incremental jobs: results kept current as new rows arrive, surviving restarts.

Streams read a folder of Parquet files (new files are new rows) with a fixed
schema, keep their progress and state in a checkpoint folder, and write
through sinks that tolerate a replayed micro-batch.  Run with
trigger(availableNow=True) they process what has arrived and stop, so the same
code serves a scheduled catch-up job and a continuous stream.
"""
