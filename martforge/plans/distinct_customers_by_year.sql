-- Buying customers, orders and lines per calendar year of online sales.
SELECT d.CalendarYear,
       CAST(count(DISTINCT o.CustomerKey) AS BIGINT) AS Customers,
       CAST(count(DISTINCT o.SalesOrderNumber) AS BIGINT) AS Orders,
       CAST(count(*) AS BIGINT) AS Transactions
FROM fact_online_sales o
LEFT JOIN dim_date d ON d.Datekey = o.DateKey
GROUP BY d.CalendarYear
