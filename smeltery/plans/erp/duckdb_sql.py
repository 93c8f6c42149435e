"""DuckDB reference queries for the ERP address extracts."""

STAGED_BRONZE_LOAD = "SELECT * FROM erp_address_extracts"

ADDRESS_UPSERT = """
    SELECT * FROM erp_address_extracts
    QUALIFY row_number() OVER (PARTITION BY addressid ORDER BY extracted_at DESC) = 1
"""

ADDRESS_HISTORY = """
    WITH openings AS (
        SELECT * FROM (SELECT DISTINCT *, [addressline1, addressline2, city, postalcode] AS address
                       FROM erp_address_extracts)
        QUALIFY address IS DISTINCT FROM
                lag(address) OVER (PARTITION BY addressid ORDER BY extracted_at)
    )
    SELECT * EXCLUDE (address, extracted_at), extracted_at AS effective_start_date,
           lead(extracted_at) OVER (PARTITION BY addressid ORDER BY extracted_at)
               AS effective_end_date,
           effective_end_date IS NULL AS is_current
    FROM openings
"""

ADDRESS_CHANGES = """
    WITH newer AS (SELECT DISTINCT * FROM erp_address_extracts),
    steps AS (
        SELECT extracted_at, lead(extracted_at) OVER (ORDER BY extracted_at) AS next_at
        FROM newer GROUP BY extracted_at
    ),
    older AS (
        SELECT newer.* REPLACE (next_at AS extracted_at)
        FROM newer JOIN steps USING (extracted_at) WHERE next_at IS NOT NULL
    )
    SELECT n.extracted_at, if(o.addressid IS NULL, 'insert', 'update_postimage') AS change_type,
           n.* EXCLUDE (extracted_at)
    FROM (FROM newer EXCEPT FROM older) n
    LEFT JOIN older o ON o.extracted_at = n.extracted_at AND o.addressid = n.addressid
    UNION ALL
    SELECT o.extracted_at, if(n.addressid IS NULL, 'delete', 'update_preimage'),
           o.* EXCLUDE (extracted_at)
    FROM (FROM older EXCEPT FROM newer) o
    LEFT JOIN newer n ON o.extracted_at = n.extracted_at AND o.addressid = n.addressid
"""
