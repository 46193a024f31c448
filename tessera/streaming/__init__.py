"""Incremental versions of reports, restartable from a checkpoint."""
