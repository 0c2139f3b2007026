-- The seven UTC days ending on the day of the extract clock's last second.
bounds AS (SELECT ((as_of - 1) // 86400 - 6) * 86400 AS lo, ((as_of - 1) // 86400 + 1) * 86400 AS hi FROM clock),
days AS (SELECT unnest(range(lo, hi, 86400)) AS ds FROM bounds)
