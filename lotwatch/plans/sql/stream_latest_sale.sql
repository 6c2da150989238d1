-- uses: market_sales
SELECT * FROM market_sales
QUALIFY row_number() OVER (PARTITION BY pin14 ORDER BY sale_date DESC, sale_price DESC) = 1
