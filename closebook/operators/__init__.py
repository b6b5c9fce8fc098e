"""DataFrame-to-DataFrame transformations, independent of storage locations.

Data volume scales with the number of symbols rather than days, which drives the design:

- A day, file or sector can be arbitrarily large, so none is ever shuffled into a single task.
- Stored rows can contain unbounded duplicates of a symbol, so they are aggregated before any
  partitioning by symbol. After that, a symbol has at most one row per calendar day.
- A DataFrame with one row per day is small enough to broadcast or sort globally; see ``days``.
"""
