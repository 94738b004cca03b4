-- Revenue, gross profit, average margin and units per product category, unknown as NULL.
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
),
enriched AS (
    SELECT l.*, pc.ProductCategoryName,
           CASE WHEN SalesAmount > 0 THEN
               sign(SalesAmount - TotalCost)
               * ((2 * abs(CAST((SalesAmount - TotalCost) * 10000 AS HUGEINT)) * 10000 + CAST(SalesAmount * 10000 AS HUGEINT))
                  // (2 * CAST(SalesAmount * 10000 AS HUGEINT)))
           END AS mh
    FROM lines l
    LEFT JOIN dim_product p ON p.ProductKey = l.ProductKey
LEFT JOIN dim_product_subcategory sc ON sc.ProductSubcategoryKey = p.ProductSubcategoryKey
LEFT JOIN dim_product_category pc ON pc.ProductCategoryKey = sc.ProductCategoryKey
)
SELECT ProductCategoryName, CAST(round(sum(SalesAmount), 2) AS DECIMAL(38, 2)) AS Revenue, CAST(round(sum(SalesAmount - TotalCost), 2) AS DECIMAL(38, 2)) AS GrossProfit,
       CASE WHEN count(mh) > 0 THEN
        CAST(CAST(sign(sum(mh)) * ((2 * abs(sum(mh)) + count(mh)) // (2 * count(mh))) AS DECIMAL(38, 0)) * 0.01 AS DECIMAL(38, 2))
    END AS AvgMarginPct,
       CAST(sum(SalesQuantity) AS BIGINT) AS UnitsSold
FROM enriched
GROUP BY ProductCategoryName
ORDER BY Revenue DESC
