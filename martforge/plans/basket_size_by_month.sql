-- Average size of the online orders of each month.
WITH orders AS (
    SELECT count(*) AS lines, sum(SalesQuantity) AS units, sum(SalesAmount) AS amount, min(DateKey) AS day
    FROM fact_online_sales GROUP BY SalesOrderNumber
)
SELECT CalendarYear, MonthNumber AS CalendarMonth, count(*) AS Orders,
       CAST(round(CAST(sum(lines) AS DOUBLE) / count(*), 2) AS DECIMAL(38, 2)) AS AvgLines,
       CAST(round(CAST(sum(units) AS DOUBLE) / count(*), 2) AS DECIMAL(38, 2)) AS AvgUnits,
       CAST(round(CAST(sum(amount) AS DOUBLE) / count(*), 2) AS DECIMAL(38, 2)) AS AvgAmount,
       CAST(round(100.0 * count(*) FILTER (WHERE lines = 1) / count(*), 2) AS DECIMAL(38, 2)) AS SingleLinePct
FROM orders LEFT JOIN dim_date ON day = Datekey
GROUP BY ALL
