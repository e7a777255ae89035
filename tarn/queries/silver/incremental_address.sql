WITH candidates AS (
    SELECT * FROM bronze_address
    WHERE addressid IS NOT NULL
    QUALIFY modifieddate = max(modifieddate) OVER (PARTITION BY addressid)
), single AS (
    SELECT * FROM candidates QUALIFY count(*) OVER (PARTITION BY addressid) = 1
)
SELECT single.* FROM silver_address JOIN single USING (addressid)
UNION ALL
SELECT * FROM silver_address ANTI JOIN single USING (addressid)
UNION ALL
SELECT * FROM candidates ANTI JOIN silver_address USING (addressid)
