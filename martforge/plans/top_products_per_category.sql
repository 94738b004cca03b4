-- The three highest-revenue products of each category.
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
per AS (
    SELECT pc.ProductCategoryName, l.ProductKey, sum(l.SalesAmount) AS rev, sum(l.SalesQuantity) AS units
    FROM lines l
    LEFT JOIN dim_product p ON p.ProductKey = l.ProductKey
LEFT JOIN dim_product_subcategory sc ON sc.ProductSubcategoryKey = p.ProductSubcategoryKey
LEFT JOIN dim_product_category pc ON pc.ProductCategoryKey = sc.ProductCategoryKey
    GROUP BY 1, 2
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY ProductCategoryName ORDER BY rev DESC, ProductKey) AS rnk FROM per
)
SELECT ProductCategoryName, ProductKey, CAST(round(rev, 2) AS DECIMAL(38, 2)) AS Revenue,
       CAST(units AS BIGINT) AS UnitsSold, CAST(rnk AS INTEGER) AS Rank
FROM ranked
WHERE rnk <= 3
