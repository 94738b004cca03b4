-- Units sold against units and amounts returned per product category.
WITH lines AS (
    SELECT 'Store' AS SaleSource, SalesKey AS SaleKey, DateKey,
           CAST(COALESCE(channelKey, -1) AS INTEGER) AS ChannelKey,
           StoreKey, ProductKey, PromotionKey, CurrencyKey,
           CAST(NULL AS BIGINT) AS CustomerKey, CAST(NULL AS VARCHAR) AS SalesOrderNumber,
           CAST(NULL AS INTEGER) AS SalesOrderLineNumber,
           SalesQuantity, SalesAmount, ReturnQuantity, ReturnAmount,
           DiscountQuantity, DiscountAmount, TotalCost, UnitCost, UnitPrice
    FROM fact_sales
    UNION ALL
    SELECT 'Online', OnlineSalesKey, DateKey, -1,
           StoreKey, ProductKey, PromotionKey, CurrencyKey,
           CustomerKey, SalesOrderNumber, SalesOrderLineNumber,
           SalesQuantity, SalesAmount, ReturnQuantity, ReturnAmount,
           DiscountQuantity, DiscountAmount, TotalCost, UnitCost, UnitPrice
    FROM fact_online_sales
)
SELECT pc.ProductCategoryName,
       CAST(sum(l.SalesQuantity) AS BIGINT) AS UnitsSold,
       CAST(sum(l.ReturnQuantity) AS BIGINT) AS ReturnedUnits,
       CAST(round(sum(COALESCE(l.ReturnAmount, 0)), 2) AS DECIMAL(38, 2)) AS ReturnedAmount,
       CAST(count(*) FILTER (WHERE l.ReturnQuantity > 0) AS BIGINT) AS ReturnLines
FROM lines l
LEFT JOIN dim_product p ON p.ProductKey = l.ProductKey
LEFT JOIN dim_product_subcategory sc ON sc.ProductSubcategoryKey = p.ProductSubcategoryKey
LEFT JOIN dim_product_category pc ON pc.ProductCategoryKey = sc.ProductCategoryKey
GROUP BY pc.ProductCategoryName
