WITH disagreeing AS (
    SELECT addressid FROM (SELECT * FROM src_address EXCEPT SELECT * FROM silver_address)
    UNION
    SELECT addressid FROM (SELECT * FROM silver_address EXCEPT SELECT * FROM src_address)
), src AS (
    SELECT addressid, count(*) AS n, max(modifieddate) AS modified FROM src_address GROUP BY addressid
), silver AS (
    SELECT addressid, count(*) AS n, max(modifieddate) AS modified FROM silver_address GROUP BY addressid
)
SELECT addressid,
       CASE
           WHEN silver.n IS NULL THEN 'only_source'
           WHEN src.n IS NULL THEN 'only_silver'
           ELSE 'different'
       END AS finding,
       coalesce(src.n, 0) AS source_rows, coalesce(silver.n, 0) AS silver_rows,
       src.modified AS source_modified, silver.modified AS silver_modified
FROM disagreeing LEFT JOIN src USING (addressid) LEFT JOIN silver USING (addressid)
WHERE addressid IS NOT NULL
