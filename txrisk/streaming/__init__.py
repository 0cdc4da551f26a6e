"""Structured Streaming jobs: raw batches and score rows arriving as files.

Every job is restartable from its checkpoint folder.  Work that writes the warehouse runs in
``foreachBatch`` and is idempotent: the warehouse manifest records which batches, fact
segments and stream epochs are already applied, so a replayed micro-batch changes nothing.
"""
