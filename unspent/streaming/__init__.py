"""Structured Streaming jobs that incrementally update tables as cards and transactions arrive.

Ledger rows count no matter how late they arrive, so a watermark could never evict state. These jobs therefore keep
their state in `VersionedTable`s rather than in executor state stores, and run each micro-batch through the same
operators as the batch jobs. This also lets a pooled card's rows be pre-aggregated or split before any shuffle by card.

State is sorted by month and key, and each batch pushes down predicates on its own months and keys, so that
it scans only the state it can affect rather than the full history.
"""
