-- Online revenue and customers by first-purchase month and months since it.
WITH counted AS (
    SELECT o.CustomerKey, o.SalesAmount,
           year(o.DateKey) * 12 + month(o.DateKey) - 1 AS m
    FROM fact_online_sales o
    WHERE o.DateKey IN (SELECT Datekey FROM dim_date)
),
cohort AS (
    SELECT CustomerKey, min(m) AS c FROM counted GROUP BY CustomerKey
)
SELECT CAST(cohort.c // 12 AS VARCHAR) || '-' || lpad(CAST(cohort.c % 12 + 1 AS VARCHAR), 2, '0') AS CohortMonth,
       CAST(counted.m - cohort.c AS INTEGER) AS MonthsSince,
       CAST(count(DISTINCT counted.CustomerKey) AS BIGINT) AS Customers,
       CAST(round(sum(counted.SalesAmount), 2) AS DECIMAL(38, 2)) AS Revenue
FROM counted
JOIN cohort ON cohort.CustomerKey IS NOT DISTINCT FROM counted.CustomerKey
GROUP BY 1, 2
