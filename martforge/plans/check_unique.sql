-- Online sales keys held by more than one row.
SELECT OnlineSalesKey AS value, CAST(count(*) AS BIGINT) AS n_records
FROM fact_online_sales
WHERE OnlineSalesKey IS NOT NULL
GROUP BY OnlineSalesKey
HAVING count(*) > 1
