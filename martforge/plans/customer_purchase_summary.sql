-- One summary row per online customer.
SELECT CustomerKey,
       CAST(count(DISTINCT SalesOrderNumber) AS BIGINT) AS Orders,
       CAST(count(*) AS BIGINT) AS Transactions,
       CAST(sum(SalesQuantity) AS BIGINT) AS UnitsSold,
       CAST(round(sum(SalesAmount), 2) AS DECIMAL(38, 2)) AS Revenue,
       min(DateKey) AS FirstPurchase, max(DateKey) AS LastPurchase
FROM fact_online_sales
GROUP BY CustomerKey
