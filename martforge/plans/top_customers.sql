-- The 20 online customers with the highest revenue.
SELECT CustomerKey, CAST(round(sum(SalesAmount), 2) AS DECIMAL(38, 2)) AS Revenue,
       CAST(count(DISTINCT SalesOrderNumber) AS BIGINT) AS Orders,
       CAST(count(*) AS BIGINT) AS Transactions
FROM fact_online_sales
GROUP BY CustomerKey
ORDER BY sum(SalesAmount) DESC, CustomerKey
LIMIT 20
