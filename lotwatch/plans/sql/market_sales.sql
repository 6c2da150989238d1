-- The dated transfers known to be at arm's length.
SELECT pin14, daterecorded AS sale_date, price_fullconsideration AS sale_price
FROM property_sales
WHERE pin14 IS NOT NULL AND sale_date IS NOT NULL
  AND sale_price > 10000 AND NOT isnan(sale_price)
  AND NOT sale_filter_ptax_flag
  AND line5_instrumenttype NOT IN ('Quit Claim Deed', 'Executor Deed', 'Beneficial interest')
