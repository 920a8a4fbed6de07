"""Structured Streaming jobs that incrementally update stored tables as uploads arrive.

A duplicate sale may arrive months after the original, so no watermark can bound the deduplication
state. The jobs therefore store that state in Parquet tables partitioned by month, and each
micro-batch reads only the partitions it affects. Executors hold no state between batches.
"""
