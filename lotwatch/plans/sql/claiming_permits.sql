-- The permit rows that keep their number out of the location tier.
-- uses: addressed_permits
SELECT permit_, _permit_type, issue_date FROM addressed_permits
UNION
SELECT permit_, _permit_type, issue_date FROM permits WHERE pins_jsonb IS NOT NULL
