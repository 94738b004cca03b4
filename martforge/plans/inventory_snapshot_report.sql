-- The last stock count of every month, summed by store and product category.
WITH counts AS (
    SELECT i.*, CalendarYear, MonthNumber AS CalendarMonth,
           row_number() OVER (PARTITION BY StoreKey, ProductKey, CalendarYear, MonthNumber
                              ORDER BY i.DateKey DESC, InventoryKey DESC) AS place
    FROM fact_inventory i LEFT JOIN dim_date ON i.DateKey = dim_date.Datekey
)
SELECT StoreKey, ProductCategoryName, CalendarYear, CalendarMonth, count(*) AS Products,
       CAST(sum(OnHandQuantity) AS BIGINT) AS OnHandQuantity, CAST(sum(OnOrderQuantity) AS BIGINT) AS OnOrderQuantity
FROM counts
LEFT JOIN dim_product USING (ProductKey)
LEFT JOIN dim_product_subcategory USING (ProductSubcategoryKey)
LEFT JOIN dim_product_category USING (ProductCategoryKey)
WHERE place = 1
GROUP BY ALL
