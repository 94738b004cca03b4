-- Store sales channel keys outside the known channels 1-4.
SELECT channelKey AS value, CAST(count(*) AS BIGINT) AS n_records
FROM fact_sales
WHERE channelKey IS NOT NULL AND channelKey NOT IN (1, 2, 3, 4)
GROUP BY channelKey
