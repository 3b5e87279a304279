"""Continuous, checkpointed versions of the ingest jobs and running counts.

Every query keeps its progress in a checkpoint folder, so a stopped query
resumes where it stopped: file sinks commit each micro-batch exactly once
through their metadata log, and the running counts keep their state in the
checkpoint and rewrite their full result each micro-batch.  No query uses a
watermark: events may arrive days late and none is dropped for lateness.
"""
