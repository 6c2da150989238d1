-- uses: market_sales
SELECT pin14, sale_date, year(sale_date)::INT AS sale_year, sale_price
FROM market_sales
WHERE sale_year <= 2023
QUALIFY row_number() OVER (PARTITION BY pin14 ORDER BY sale_date DESC, sale_price DESC) = 1
