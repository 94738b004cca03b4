-- Revenue and gross profit per store country and calendar year.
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
SELECT g.RegionCountryName AS StoreCountry, d.CalendarYear,
       CAST(round(sum(l.SalesAmount), 2) AS DECIMAL(38, 2)) AS Revenue,
       CAST(round(sum(l.SalesAmount - l.TotalCost), 2) AS DECIMAL(38, 2)) AS GrossProfit
FROM lines l
LEFT JOIN dim_store s ON s.StoreKey = l.StoreKey
LEFT JOIN dim_geography g ON g.GeographyKey = s.GeographyKey
LEFT JOIN dim_date d ON d.Datekey = l.DateKey
GROUP BY 1, 2
