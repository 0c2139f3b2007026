-- The extract clock: top of the hour after the newest ledger entry.
clock AS (SELECT (max(add_time) // 3600 + 1) * 3600 AS as_of FROM charges)
