-- One summary row per online order number as stored.
SELECT SalesOrderNumber,
       CAST(count(*) AS BIGINT) AS Lines,
       CAST(count(DISTINCT SalesOrderLineNumber) AS BIGINT) AS DistinctLines,
       CAST(sum(SalesQuantity) AS BIGINT) AS UnitsSold,
       CAST(round(sum(SalesAmount), 2) AS DECIMAL(38, 2)) AS OrderAmount,
       min(DateKey) AS OrderDate,
       CAST(count(DISTINCT CustomerKey) AS BIGINT) AS Customers
FROM fact_online_sales
GROUP BY SalesOrderNumber
