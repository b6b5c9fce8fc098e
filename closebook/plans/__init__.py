"""Batch jobs: each reads its input, applies operators, then writes and returns the result.

Every job is idempotent and can be rerun, even after an interruption, without losing or duplicating
data.
"""
