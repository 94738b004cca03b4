-- Revenue and discounts granted per promotion key present in the lines.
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
    SELECT PromotionKey, sum(SalesAmount) AS rev, sum(COALESCE(DiscountAmount, 0)) AS disc,
           count(DiscountAmount) AS disc_lines, sum(SalesQuantity) AS units, count(*) AS n
    FROM lines
    GROUP BY PromotionKey
)
SELECT per.PromotionKey, pr.PromotionName, pr.PromotionType, pr.DiscountPercent,
       CAST(round(rev, 2) AS DECIMAL(38, 2)) AS Revenue, CAST(round(disc, 2) AS DECIMAL(38, 2)) AS Discounts,
       CAST(disc_lines AS BIGINT) AS DiscountedLines, CAST(units AS BIGINT) AS UnitsSold, CAST(n AS BIGINT) AS Transactions
FROM per
LEFT JOIN dim_promotion pr ON pr.PromotionKey = per.PromotionKey
