-- NULLs in the declared required columns of online sales.
SELECT 'OnlineSalesKey' AS column_name, CAST(count(*) FILTER (WHERE OnlineSalesKey IS NULL) AS BIGINT) AS violations FROM fact_online_sales
UNION ALL
SELECT 'DateKey' AS column_name, CAST(count(*) FILTER (WHERE DateKey IS NULL) AS BIGINT) AS violations FROM fact_online_sales
UNION ALL
SELECT 'StoreKey' AS column_name, CAST(count(*) FILTER (WHERE StoreKey IS NULL) AS BIGINT) AS violations FROM fact_online_sales
UNION ALL
SELECT 'ProductKey' AS column_name, CAST(count(*) FILTER (WHERE ProductKey IS NULL) AS BIGINT) AS violations FROM fact_online_sales
UNION ALL
SELECT 'PromotionKey' AS column_name, CAST(count(*) FILTER (WHERE PromotionKey IS NULL) AS BIGINT) AS violations FROM fact_online_sales
UNION ALL
SELECT 'CurrencyKey' AS column_name, CAST(count(*) FILTER (WHERE CurrencyKey IS NULL) AS BIGINT) AS violations FROM fact_online_sales
UNION ALL
SELECT 'CustomerKey' AS column_name, CAST(count(*) FILTER (WHERE CustomerKey IS NULL) AS BIGINT) AS violations FROM fact_online_sales
UNION ALL
SELECT 'SalesOrderNumber' AS column_name, CAST(count(*) FILTER (WHERE SalesOrderNumber IS NULL) AS BIGINT) AS violations FROM fact_online_sales
UNION ALL
SELECT 'SalesQuantity' AS column_name, CAST(count(*) FILTER (WHERE SalesQuantity IS NULL) AS BIGINT) AS violations FROM fact_online_sales
UNION ALL
SELECT 'SalesAmount' AS column_name, CAST(count(*) FILTER (WHERE SalesAmount IS NULL) AS BIGINT) AS violations FROM fact_online_sales
UNION ALL
SELECT 'ReturnQuantity' AS column_name, CAST(count(*) FILTER (WHERE ReturnQuantity IS NULL) AS BIGINT) AS violations FROM fact_online_sales
UNION ALL
SELECT 'TotalCost' AS column_name, CAST(count(*) FILTER (WHERE TotalCost IS NULL) AS BIGINT) AS violations FROM fact_online_sales
