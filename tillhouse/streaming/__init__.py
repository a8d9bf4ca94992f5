"""Streaming jobs that update tables incrementally as files arrive.

Late rows must never be dropped, so watermarks cannot be used to evict state from Spark's state
store. State is stored in Parquet journals instead, where it uses no executor memory and each
micro-batch reads only the part it needs. Micro-batches are stored by batch ID, which makes replay
after a restart idempotent.
"""
