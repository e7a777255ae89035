WITH candidates AS (
    SELECT * FROM bronze_address
    WHERE addressid IS NOT NULL
    QUALIFY modifieddate = max(modifieddate) OVER (PARTITION BY addressid)
), single AS (
    SELECT * FROM candidates QUALIFY count(*) OVER (PARTITION BY addressid) = 1
), altered AS (
    SELECT kept.* FROM silver_address kept JOIN single USING (addressid) WHERE kept IS DISTINCT FROM single
)
SELECT 'update_before' AS change_type, * FROM altered
UNION ALL
SELECT 'update_after', single.* FROM altered JOIN single USING (addressid)
UNION ALL
SELECT 'insert', * FROM candidates ANTI JOIN silver_address USING (addressid)
