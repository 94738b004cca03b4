-- Lines and amount by source and whole days from sale date to load date.
WITH lines AS (
    SELECT 'Store' AS source, DateKey, LoadDate, SalesAmount FROM fact_sales
    UNION ALL
    SELECT 'Online', DateKey, LoadDate, SalesAmount FROM fact_online_sales
)
SELECT source, CAST(date_diff('day', DateKey, CAST(LoadDate AS DATE)) AS INTEGER) AS lag_days,
       CAST(count(*) AS BIGINT) AS lines, CAST(sum(SalesAmount) AS DECIMAL(38, 4)) AS amount
FROM lines
GROUP BY 1, 2
