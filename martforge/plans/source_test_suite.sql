-- The 26 source data tests: key not-null and uniqueness, plus store sales date and product not-null.
SELECT table_name, column_name, test, failures, failures = 0 AS passed FROM (
SELECT 'fact_sales' AS table_name, 'SalesKey' AS column_name, 'not_null' AS test, CAST(count(*) FILTER (WHERE SalesKey IS NULL) AS BIGINT) AS failures FROM fact_sales
UNION ALL
SELECT 'fact_sales', 'SalesKey', 'unique', CAST(count(*) AS BIGINT) FROM (SELECT SalesKey FROM fact_sales WHERE SalesKey IS NOT NULL GROUP BY SalesKey HAVING count(*) > 1)
UNION ALL
SELECT 'fact_sales', 'DateKey', 'not_null', CAST(count(*) FILTER (WHERE DateKey IS NULL) AS BIGINT) FROM fact_sales
UNION ALL
SELECT 'fact_sales', 'ProductKey', 'not_null', CAST(count(*) FILTER (WHERE ProductKey IS NULL) AS BIGINT) FROM fact_sales
UNION ALL
SELECT 'fact_online_sales' AS table_name, 'OnlineSalesKey' AS column_name, 'not_null' AS test, CAST(count(*) FILTER (WHERE OnlineSalesKey IS NULL) AS BIGINT) AS failures FROM fact_online_sales
UNION ALL
SELECT 'fact_online_sales', 'OnlineSalesKey', 'unique', CAST(count(*) AS BIGINT) FROM (SELECT OnlineSalesKey FROM fact_online_sales WHERE OnlineSalesKey IS NOT NULL GROUP BY OnlineSalesKey HAVING count(*) > 1)
UNION ALL
SELECT 'dim_date' AS table_name, 'Datekey' AS column_name, 'not_null' AS test, CAST(count(*) FILTER (WHERE Datekey IS NULL) AS BIGINT) AS failures FROM dim_date
UNION ALL
SELECT 'dim_date', 'Datekey', 'unique', CAST(count(*) AS BIGINT) FROM (SELECT Datekey FROM dim_date WHERE Datekey IS NOT NULL GROUP BY Datekey HAVING count(*) > 1)
UNION ALL
SELECT 'dim_channel' AS table_name, 'ChannelKey' AS column_name, 'not_null' AS test, CAST(count(*) FILTER (WHERE ChannelKey IS NULL) AS BIGINT) AS failures FROM dim_channel
UNION ALL
SELECT 'dim_channel', 'ChannelKey', 'unique', CAST(count(*) AS BIGINT) FROM (SELECT ChannelKey FROM dim_channel WHERE ChannelKey IS NOT NULL GROUP BY ChannelKey HAVING count(*) > 1)
UNION ALL
SELECT 'dim_store' AS table_name, 'StoreKey' AS column_name, 'not_null' AS test, CAST(count(*) FILTER (WHERE StoreKey IS NULL) AS BIGINT) AS failures FROM dim_store
UNION ALL
SELECT 'dim_store', 'StoreKey', 'unique', CAST(count(*) AS BIGINT) FROM (SELECT StoreKey FROM dim_store WHERE StoreKey IS NOT NULL GROUP BY StoreKey HAVING count(*) > 1)
UNION ALL
SELECT 'dim_geography' AS table_name, 'GeographyKey' AS column_name, 'not_null' AS test, CAST(count(*) FILTER (WHERE GeographyKey IS NULL) AS BIGINT) AS failures FROM dim_geography
UNION ALL
SELECT 'dim_geography', 'GeographyKey', 'unique', CAST(count(*) AS BIGINT) FROM (SELECT GeographyKey FROM dim_geography WHERE GeographyKey IS NOT NULL GROUP BY GeographyKey HAVING count(*) > 1)
UNION ALL
SELECT 'dim_product' AS table_name, 'ProductKey' AS column_name, 'not_null' AS test, CAST(count(*) FILTER (WHERE ProductKey IS NULL) AS BIGINT) AS failures FROM dim_product
UNION ALL
SELECT 'dim_product', 'ProductKey', 'unique', CAST(count(*) AS BIGINT) FROM (SELECT ProductKey FROM dim_product WHERE ProductKey IS NOT NULL GROUP BY ProductKey HAVING count(*) > 1)
UNION ALL
SELECT 'dim_product_subcategory' AS table_name, 'ProductSubcategoryKey' AS column_name, 'not_null' AS test, CAST(count(*) FILTER (WHERE ProductSubcategoryKey IS NULL) AS BIGINT) AS failures FROM dim_product_subcategory
UNION ALL
SELECT 'dim_product_subcategory', 'ProductSubcategoryKey', 'unique', CAST(count(*) AS BIGINT) FROM (SELECT ProductSubcategoryKey FROM dim_product_subcategory WHERE ProductSubcategoryKey IS NOT NULL GROUP BY ProductSubcategoryKey HAVING count(*) > 1)
UNION ALL
SELECT 'dim_product_category' AS table_name, 'ProductCategoryKey' AS column_name, 'not_null' AS test, CAST(count(*) FILTER (WHERE ProductCategoryKey IS NULL) AS BIGINT) AS failures FROM dim_product_category
UNION ALL
SELECT 'dim_product_category', 'ProductCategoryKey', 'unique', CAST(count(*) AS BIGINT) FROM (SELECT ProductCategoryKey FROM dim_product_category WHERE ProductCategoryKey IS NOT NULL GROUP BY ProductCategoryKey HAVING count(*) > 1)
UNION ALL
SELECT 'dim_customer' AS table_name, 'CustomerKey' AS column_name, 'not_null' AS test, CAST(count(*) FILTER (WHERE CustomerKey IS NULL) AS BIGINT) AS failures FROM dim_customer
UNION ALL
SELECT 'dim_customer', 'CustomerKey', 'unique', CAST(count(*) AS BIGINT) FROM (SELECT CustomerKey FROM dim_customer WHERE CustomerKey IS NOT NULL GROUP BY CustomerKey HAVING count(*) > 1)
UNION ALL
SELECT 'dim_promotion' AS table_name, 'PromotionKey' AS column_name, 'not_null' AS test, CAST(count(*) FILTER (WHERE PromotionKey IS NULL) AS BIGINT) AS failures FROM dim_promotion
UNION ALL
SELECT 'dim_promotion', 'PromotionKey', 'unique', CAST(count(*) AS BIGINT) FROM (SELECT PromotionKey FROM dim_promotion WHERE PromotionKey IS NOT NULL GROUP BY PromotionKey HAVING count(*) > 1)
UNION ALL
SELECT 'dim_currency' AS table_name, 'CurrencyKey' AS column_name, 'not_null' AS test, CAST(count(*) FILTER (WHERE CurrencyKey IS NULL) AS BIGINT) AS failures FROM dim_currency
UNION ALL
SELECT 'dim_currency', 'CurrencyKey', 'unique', CAST(count(*) AS BIGINT) FROM (SELECT CurrencyKey FROM dim_currency WHERE CurrencyKey IS NOT NULL GROUP BY CurrencyKey HAVING count(*) > 1)
)
