-- Each permit row once per mention of a PIN in its list.
SELECT *
FROM (
    SELECT *, unnest(CASE WHEN json_valid(pins_jsonb) THEN pins_jsonb ->> '$[*]' END) AS pin14
    FROM permits
)
WHERE pin14 IS NOT NULL
