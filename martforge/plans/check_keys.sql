-- Declared primary and alternate key violations of the twelve sources.
SELECT 'fact_sales' AS table_name, 'primary' AS key_type, 'SalesKey' AS column_name, CAST((SELECT count(*) FROM fact_sales WHERE SalesKey IS NULL) + (SELECT count(*) FROM (SELECT SalesKey FROM fact_sales WHERE SalesKey IS NOT NULL GROUP BY SalesKey HAVING count(*) > 1)) AS BIGINT) AS violations
UNION ALL
SELECT 'fact_online_sales' AS table_name, 'primary' AS key_type, 'OnlineSalesKey' AS column_name, CAST((SELECT count(*) FROM fact_online_sales WHERE OnlineSalesKey IS NULL) + (SELECT count(*) FROM (SELECT OnlineSalesKey FROM fact_online_sales WHERE OnlineSalesKey IS NOT NULL GROUP BY OnlineSalesKey HAVING count(*) > 1)) AS BIGINT) AS violations
UNION ALL
SELECT 'dim_date' AS table_name, 'primary' AS key_type, 'Datekey' AS column_name, CAST((SELECT count(*) FROM dim_date WHERE Datekey IS NULL) + (SELECT count(*) FROM (SELECT Datekey FROM dim_date WHERE Datekey IS NOT NULL GROUP BY Datekey HAVING count(*) > 1)) AS BIGINT) AS violations
UNION ALL
SELECT 'dim_channel' AS table_name, 'primary' AS key_type, 'ChannelKey' AS column_name, CAST((SELECT count(*) FROM dim_channel WHERE ChannelKey IS NULL) + (SELECT count(*) FROM (SELECT ChannelKey FROM dim_channel WHERE ChannelKey IS NOT NULL GROUP BY ChannelKey HAVING count(*) > 1)) AS BIGINT) AS violations
UNION ALL
SELECT 'dim_store' AS table_name, 'primary' AS key_type, 'StoreKey' AS column_name, CAST((SELECT count(*) FROM dim_store WHERE StoreKey IS NULL) + (SELECT count(*) FROM (SELECT StoreKey FROM dim_store WHERE StoreKey IS NOT NULL GROUP BY StoreKey HAVING count(*) > 1)) AS BIGINT) AS violations
UNION ALL
SELECT 'dim_geography' AS table_name, 'primary' AS key_type, 'GeographyKey' AS column_name, CAST((SELECT count(*) FROM dim_geography WHERE GeographyKey IS NULL) + (SELECT count(*) FROM (SELECT GeographyKey FROM dim_geography WHERE GeographyKey IS NOT NULL GROUP BY GeographyKey HAVING count(*) > 1)) AS BIGINT) AS violations
UNION ALL
SELECT 'dim_product' AS table_name, 'primary' AS key_type, 'ProductKey' AS column_name, CAST((SELECT count(*) FROM dim_product WHERE ProductKey IS NULL) + (SELECT count(*) FROM (SELECT ProductKey FROM dim_product WHERE ProductKey IS NOT NULL GROUP BY ProductKey HAVING count(*) > 1)) AS BIGINT) AS violations
UNION ALL
SELECT 'dim_product_subcategory' AS table_name, 'primary' AS key_type, 'ProductSubcategoryKey' AS column_name, CAST((SELECT count(*) FROM dim_product_subcategory WHERE ProductSubcategoryKey IS NULL) + (SELECT count(*) FROM (SELECT ProductSubcategoryKey FROM dim_product_subcategory WHERE ProductSubcategoryKey IS NOT NULL GROUP BY ProductSubcategoryKey HAVING count(*) > 1)) AS BIGINT) AS violations
UNION ALL
SELECT 'dim_product_category' AS table_name, 'primary' AS key_type, 'ProductCategoryKey' AS column_name, CAST((SELECT count(*) FROM dim_product_category WHERE ProductCategoryKey IS NULL) + (SELECT count(*) FROM (SELECT ProductCategoryKey FROM dim_product_category WHERE ProductCategoryKey IS NOT NULL GROUP BY ProductCategoryKey HAVING count(*) > 1)) AS BIGINT) AS violations
UNION ALL
SELECT 'dim_customer' AS table_name, 'primary' AS key_type, 'CustomerKey' AS column_name, CAST((SELECT count(*) FROM dim_customer WHERE CustomerKey IS NULL) + (SELECT count(*) FROM (SELECT CustomerKey FROM dim_customer WHERE CustomerKey IS NOT NULL GROUP BY CustomerKey HAVING count(*) > 1)) AS BIGINT) AS violations
UNION ALL
SELECT 'dim_promotion' AS table_name, 'primary' AS key_type, 'PromotionKey' AS column_name, CAST((SELECT count(*) FROM dim_promotion WHERE PromotionKey IS NULL) + (SELECT count(*) FROM (SELECT PromotionKey FROM dim_promotion WHERE PromotionKey IS NOT NULL GROUP BY PromotionKey HAVING count(*) > 1)) AS BIGINT) AS violations
UNION ALL
SELECT 'dim_currency' AS table_name, 'primary' AS key_type, 'CurrencyKey' AS column_name, CAST((SELECT count(*) FROM dim_currency WHERE CurrencyKey IS NULL) + (SELECT count(*) FROM (SELECT CurrencyKey FROM dim_currency WHERE CurrencyKey IS NOT NULL GROUP BY CurrencyKey HAVING count(*) > 1)) AS BIGINT) AS violations
UNION ALL
SELECT 'dim_product_subcategory', 'unique', 'ProductSubcategoryLabel', CAST((SELECT count(*) FROM (SELECT ProductSubcategoryLabel FROM dim_product_subcategory WHERE ProductSubcategoryLabel IS NOT NULL GROUP BY ProductSubcategoryLabel HAVING count(*) > 1)) AS BIGINT)
UNION ALL
SELECT 'dim_product_category', 'unique', 'ProductCategoryLabel', CAST((SELECT count(*) FROM (SELECT ProductCategoryLabel FROM dim_product_category WHERE ProductCategoryLabel IS NOT NULL GROUP BY ProductCategoryLabel HAVING count(*) > 1)) AS BIGINT)
UNION ALL
SELECT 'dim_customer', 'unique', 'CustomerLabel', CAST((SELECT count(*) FROM (SELECT CustomerLabel FROM dim_customer WHERE CustomerLabel IS NOT NULL GROUP BY CustomerLabel HAVING count(*) > 1)) AS BIGINT)
UNION ALL
SELECT 'dim_promotion', 'unique', 'PromotionLabel', CAST((SELECT count(*) FROM (SELECT PromotionLabel FROM dim_promotion WHERE PromotionLabel IS NOT NULL GROUP BY PromotionLabel HAVING count(*) > 1)) AS BIGINT)
UNION ALL
SELECT 'dim_currency', 'unique', 'CurrencyLabel', CAST((SELECT count(*) FROM (SELECT CurrencyLabel FROM dim_currency WHERE CurrencyLabel IS NOT NULL GROUP BY CurrencyLabel HAVING count(*) > 1)) AS BIGINT)
