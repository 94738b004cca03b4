-- Row counts of the product, store and customer marts.
SELECT 'DimProductEnriched' AS Mart, CAST(count(*) AS BIGINT) AS Rows
FROM dim_product p
LEFT JOIN dim_product_subcategory sc ON sc.ProductSubcategoryKey = p.ProductSubcategoryKey
LEFT JOIN dim_product_category pc ON pc.ProductCategoryKey = sc.ProductCategoryKey
UNION ALL
SELECT 'DimStoreEnriched', CAST(count(*) AS BIGINT)
FROM dim_store s LEFT JOIN dim_geography g ON g.GeographyKey = s.GeographyKey
UNION ALL
SELECT 'DimCustomerEnriched', CAST(count(*) AS BIGINT)
FROM dim_customer c LEFT JOIN dim_geography g ON g.GeographyKey = c.GeographyKey
