-- Revenue, profit, units and products sold per brand.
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
SELECT p.BrandName, CAST(round(sum(l.SalesAmount), 2) AS DECIMAL(38, 2)) AS Revenue,
       CAST(round(sum(l.SalesAmount - l.TotalCost), 2) AS DECIMAL(38, 2)) AS GrossProfit,
       CAST(sum(l.SalesQuantity) AS BIGINT) AS UnitsSold,
       CAST(count(DISTINCT l.ProductKey) AS BIGINT) AS Products
FROM lines l
LEFT JOIN dim_product p ON p.ProductKey = l.ProductKey
GROUP BY p.BrandName
