-- The 168 clock hours before the extract clock.
hbounds AS (SELECT as_of - 168 * 3600 AS lo, as_of AS hi FROM clock),
hours AS (SELECT unnest(range(lo, hi, 3600)) AS hs FROM hbounds)
