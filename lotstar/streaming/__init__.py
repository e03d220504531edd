"""Structured Streaming jobs that incrementally update warehouse tables.

Each function returns a `MicroBatchLoadJob` for the caller to start. Rows can arrive months late and must still be
processed, so no job uses a watermark. Unbounded state is therefore kept in Parquet tables rather than in a state
store, where it could never be evicted.
"""
