-- Cost of goods sold against the average month-end value of stock, by product category and year.
WITH categories AS (
    SELECT ProductKey, ProductCategoryName
    FROM dim_product
    LEFT JOIN dim_product_subcategory USING (ProductSubcategoryKey)
    LEFT JOIN dim_product_category USING (ProductCategoryKey)
),
lines AS (
    SELECT ProductKey, DateKey, TotalCost FROM fact_sales
    UNION ALL
    SELECT ProductKey, DateKey, TotalCost FROM fact_online_sales
),
cost AS (
    SELECT ProductCategoryName, CalendarYear, sum(TotalCost) AS cost
    FROM lines l LEFT JOIN dim_date d ON l.DateKey = d.Datekey LEFT JOIN categories USING (ProductKey)
    GROUP BY ALL
),
counts AS (
    SELECT i.*, CalendarYear, MonthNumber,
           row_number() OVER (PARTITION BY StoreKey, ProductKey, CalendarYear, MonthNumber
                              ORDER BY i.DateKey DESC, InventoryKey DESC) AS place
    FROM fact_inventory i LEFT JOIN dim_date d ON i.DateKey = d.Datekey
),
months AS (
    SELECT ProductCategoryName, CalendarYear, MonthNumber, sum(OnHandQuantity * UnitCost) AS value
    FROM counts LEFT JOIN categories USING (ProductKey)
    WHERE place = 1
    GROUP BY ALL
),
stock AS (
    SELECT ProductCategoryName, CalendarYear, CAST(sum(value) * 10000 AS HUGEINT) AS v, count(*) AS n FROM months GROUP BY ALL
),
both_sides AS (
    SELECT COALESCE(c.ProductCategoryName, s.ProductCategoryName) AS ProductCategoryName,
           COALESCE(c.CalendarYear, s.CalendarYear) AS CalendarYear,
           COALESCE(cost, 0) AS cost, CAST(COALESCE(cost, 0) * 10000 AS HUGEINT) AS c, v, n
    FROM cost c FULL JOIN stock s
      ON COALESCE(c.ProductCategoryName, '?') = COALESCE(s.ProductCategoryName, '?')
     AND COALESCE(c.CalendarYear, 0) = COALESCE(s.CalendarYear, 0)
)
SELECT ProductCategoryName, CalendarYear, CAST(round(cost, 2) AS DECIMAL(38, 2)) AS CostOfSales,
       CAST(CAST(sign(v) * ((2 * abs(v) + 100 * n) // (200 * n)) AS DECIMAL(38, 0)) * 0.01 AS DECIMAL(38, 2)) AS AvgStockValue,
       CASE WHEN v > 0 THEN
           CAST(CAST(sign(c) * ((200 * abs(c) * n + v) // (2 * v)) AS DECIMAL(38, 0)) * 0.01 AS DECIMAL(38, 2))
       END AS Turnover
FROM both_sides
