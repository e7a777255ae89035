WITH at_cutoff AS (
    SELECT addressid, max(modifieddate) AS in_force
    FROM bronze_address WHERE modifieddate <= TIMESTAMP '2024-01-01' GROUP BY addressid
)
SELECT b.*, CASE WHEN modifieddate < in_force THEN 'archive' ELSE 'bronze' END AS kept_in
FROM bronze_address b LEFT JOIN at_cutoff USING (addressid)
