-- Buying customers of online sales by calendar year, quarter and month.
WITH lines AS (
    SELECT d.CalendarYear AS y, TRY_CAST(replace(d.CalendarQuarterLabel, 'Q', '') AS BIGINT) AS q, d.MonthNumber AS m, o.CustomerKey
    FROM fact_online_sales o
    LEFT JOIN dim_date d ON d.Datekey = o.DateKey
    WHERE o.CustomerKey IS NOT NULL
)
SELECT 'year' AS Period, y AS CalendarYear, NULL::BIGINT AS CalendarQuarter, NULL::INTEGER AS CalendarMonth,
       count(DISTINCT CustomerKey) AS Customers
FROM lines GROUP BY y
UNION ALL
SELECT 'quarter', y, q, NULL, count(DISTINCT CustomerKey) FROM lines GROUP BY y, q
UNION ALL
SELECT 'month', y, q, m, count(DISTINCT CustomerKey) FROM lines GROUP BY y, q, m
