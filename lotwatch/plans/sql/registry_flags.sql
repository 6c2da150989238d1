SELECT pin14, max(is_vacant) AS is_vacant, max(in_tax_sale) AS in_tax_sale
FROM (
    SELECT pin14, 1 AS is_vacant, 0 AS in_tax_sale FROM vacancy_registry WHERE pin14 <> ''
    UNION ALL
    SELECT pin14, 0, 1 FROM tax_sales WHERE status = 'Forfeited' AND pin14 IS NOT NULL
)
GROUP BY pin14
