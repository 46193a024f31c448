"""tessera: batch and streaming analytics on Spark DataFrames.

Operators are plain functions from DataFrames and column names to lazy
DataFrames built from native Spark expressions, so Catalyst can prune,
push down and pipeline them.  The ``plans`` package composes them into
ready-made reports over a school exam register, a gem price list, an
order log and free text; ``sources`` holds typed ingest and sinks, and
``streaming`` the incremental versions of two reports.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
