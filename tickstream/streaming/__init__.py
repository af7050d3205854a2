"""Streaming jobs: topic ingest into the keyed trade table, frame publishing,
frame admission and reports, and topic inspection.  Each job writes every
micro-batch idempotently, so a restart on the same checkpoint neither loses
nor repeats rows."""
