-- Store sales lines without a channel key.
SELECT * FROM fact_sales WHERE channelKey IS NULL
