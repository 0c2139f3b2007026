WITH {clock}, {days},
m AS (
  SELECT (add_time // 86400) * 86400 AS ds, count(DISTINCT charge_id) AS charges_added,
         count(DISTINCT CASE WHEN charge_time < add_time - 86400 THEN charge_id END) AS backdated,
         count(DISTINCT CASE WHEN charge_time > add_time THEN charge_id END) AS future_dated,
         count(DISTINCT CASE WHEN charge_time IS NULL THEN charge_id END) AS missing_charge_time
  FROM charges, bounds WHERE add_time >= lo AND add_time < hi
  GROUP BY 1)
SELECT CAST(epoch_ms(d.ds * 1000) AS DATE) AS day, coalesce(charges_added, 0) AS charges_added,
       coalesce(backdated, 0) AS backdated, coalesce(future_dated, 0) AS future_dated,
       coalesce(missing_charge_time, 0) AS missing_charge_time
FROM days d LEFT JOIN m ON m.ds = d.ds
