-- Year-over-year revenue growth per product category.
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
    SELECT pc.ProductCategoryName, d.CalendarYear, sum(l.SalesAmount) AS rev
    FROM lines l
    LEFT JOIN dim_date d ON d.Datekey = l.DateKey
    LEFT JOIN dim_product p ON p.ProductKey = l.ProductKey
LEFT JOIN dim_product_subcategory sc ON sc.ProductSubcategoryKey = p.ProductSubcategoryKey
LEFT JOIN dim_product_category pc ON pc.ProductCategoryKey = sc.ProductCategoryKey
    WHERE d.CalendarYear IS NOT NULL
    GROUP BY 1, 2
),
paired AS (
    SELECT cur.ProductCategoryName, cur.CalendarYear, cur.rev, prev.rev AS prev_rev,
           CAST((cur.rev - prev.rev) * 10000 AS HUGEINT) * 10000 AS num, CAST(prev.rev * 10000 AS HUGEINT) AS den
    FROM per cur
    LEFT JOIN per prev
      ON prev.CalendarYear = cur.CalendarYear - 1
     AND prev.ProductCategoryName IS NOT DISTINCT FROM cur.ProductCategoryName
)
SELECT ProductCategoryName, CalendarYear,
       CAST(round(rev, 2) AS DECIMAL(38, 2)) AS Revenue,
       CAST(round(prev_rev, 2) AS DECIMAL(38, 2)) AS PrevRevenue,
       CASE WHEN den <> 0 THEN
           CAST(CAST(sign(num) * sign(den) * ((2 * abs(num) + abs(den)) // (2 * abs(den))) AS DECIMAL(38, 0)) * 0.01 AS DECIMAL(38, 2))
       END AS GrowthPct
FROM paired
