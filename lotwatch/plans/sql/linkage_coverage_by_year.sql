-- uses: permit_parcel_links
SELECT
    issue_year,
    count(*) AS permit_count,
    count(*) FILTER (addressed AND NOT listed) AS address_only,
    count(*) FILTER (listed AND NOT addressed) AS pin_list_only,
    count(*) FILTER (addressed AND listed) AS address_and_list,
    count(*) FILTER (located) AS location_only,
    count(*) FILTER (located IS NULL) AS unlinked
FROM (
    SELECT
        year(min(issue_date))::INT AS issue_year,
        bool_or(by_address) AS addressed, bool_or(by_pin_list) AS listed, bool_or(by_location) AS located
    FROM permits LEFT JOIN permit_parcel_links USING (permit_)
    WHERE permit_ IS NOT NULL AND issue_date IS NOT NULL
    GROUP BY permit_
)
GROUP BY issue_year
