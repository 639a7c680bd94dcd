"""Structured Streaming versions of the running reports.

Each report is an update-mode streaming aggregate whose changed rows are written
per micro-batch to a sink folder (idempotently, keyed by batch id) with the
query's progress and state checkpointed next to it; the current report is the
latest row per key in the sink. Re-running a stopped query resumes from its
checkpoint without counting any input twice.
"""
