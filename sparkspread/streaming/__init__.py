"""Structured Streaming jobs that update stored tables incrementally.

Late-arriving accounting data must always be included, so no watermark could safely evict state. The jobs
therefore avoid the state store: each micro-batch is aggregated independently and merged into the affected
periods of an `IncrementalTable`. The table commits the batch ID with the data, which gives exactly-once
semantics even if a batch is replayed after a restart.

Writer builders take any streaming DataFrame and return a writer for the caller to start with a
trigger of their choice. A `stream_*` job replays a stored table through a writer and returns the final result.
"""
