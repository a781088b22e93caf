"""Structured Streaming jobs over arriving raw readings.

Every job checkpoints its progress, so a restart reads only input it has not
processed, and writes its result through ``foreachBatch`` into run folders
keyed by batch id, so a re-executed batch rewrites its own output instead of
adding to it.
"""
