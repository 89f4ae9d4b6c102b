WITH openings AS (
    SELECT * FROM ($asset_register)
    WHERE region IS NOT NULL AND capacity_kw IS NOT NULL
    WINDOW filings AS (PARTITION BY asset_id ORDER BY received_at)
    QUALIFY (lag(region) OVER filings = region AND lag(capacity_kw) OVER filings = capacity_kw) IS NOT TRUE
)
SELECT asset_id, row_number() OVER versions AS version_no, asset_type, region, capacity_kw,
       received_at AS valid_from, lead(received_at) OVER versions AS valid_to
FROM openings
WINDOW versions AS (PARTITION BY asset_id ORDER BY received_at)
