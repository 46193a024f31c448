"""Typed ingest, quarantines, file and catalog sinks, partition loads."""
