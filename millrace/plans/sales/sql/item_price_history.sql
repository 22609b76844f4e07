-- uses: current_lines
WITH charged AS (
    SELECT ItemCode, sale_date, ItemPrice AS price, count(*) AS times
    FROM current_lines
    WHERE ItemCode IS NOT NULL AND ItemPrice IS NOT NULL AND CreatedTime IS NOT NULL
    GROUP BY ALL
), daily AS (
    FROM charged QUALIFY row_number() OVER (PARTITION BY ItemCode, sale_date ORDER BY times DESC, price) = 1
), runs AS (
    SELECT *, row_number() OVER (PARTITION BY ItemCode ORDER BY sale_date)
              - row_number() OVER (PARTITION BY ItemCode, price ORDER BY sale_date) AS run
    FROM daily
)
SELECT ItemCode, min(sale_date) AS first_date, max(sale_date) AS last_date, price, count(*) AS selling_days
FROM runs
GROUP BY ItemCode, price, run
