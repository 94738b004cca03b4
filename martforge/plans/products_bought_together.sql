-- Pairs of products in the same online orders.
WITH held AS (SELECT DISTINCT SalesOrderNumber, ProductKey FROM fact_online_sales),
     each_one AS (SELECT ProductKey, count(*) AS n FROM held GROUP BY ProductKey)
SELECT a.ProductKey AS ProductKeyA, b.ProductKey AS ProductKeyB, count(*) AS Orders,
       any_value(x.n) AS OrdersA, any_value(y.n) AS OrdersB,
       CAST(count(*) AS DOUBLE) * (SELECT count(DISTINCT SalesOrderNumber) FROM held)
           / (any_value(x.n) * any_value(y.n)) AS Lift
FROM held a
JOIN held b ON a.SalesOrderNumber = b.SalesOrderNumber AND a.ProductKey < b.ProductKey
JOIN each_one x ON x.ProductKey = a.ProductKey
JOIN each_one y ON y.ProductKey = b.ProductKey
GROUP BY a.ProductKey, b.ProductKey
