"""Structured Streaming jobs. Each processes the data that arrived since its last run, then stops.

Daily data and corrections can arrive arbitrarily late, so no job uses a watermark. Micro-batch
processing is idempotent, which makes the result independent of order, batching and restarts.
"""
