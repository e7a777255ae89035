WITH candidates AS (
    SELECT * FROM bronze_customer
    WHERE customerid IS NOT NULL
    QUALIFY modifieddate = max(modifieddate) OVER (PARTITION BY customerid)
), single AS (
    SELECT * FROM candidates QUALIFY count(*) OVER (PARTITION BY customerid) = 1
), merged AS (
    SELECT single.* FROM silver_customer JOIN single USING (customerid)
    UNION ALL
    SELECT * FROM silver_customer ANTI JOIN single USING (customerid)
    UNION ALL
    SELECT * FROM candidates ANTI JOIN silver_customer USING (customerid)
), copies AS (
    SELECT customerid, territoryid, accountnumber, customertype, rowguid, modifieddate,
           count(*) FILTER (NOT is_after) AS n_before, count(*) FILTER (is_after) AS n_after
    FROM (SELECT *, false AS is_after FROM silver_customer UNION ALL SELECT *, true FROM merged)
    GROUP BY ALL
)
SELECT territoryid, sum(n_before)::BIGINT AS rows_before, sum(n_after)::BIGINT AS rows_after,
       CASE
           WHEN rows_before = 0 THEN 'created'
           WHEN rows_after = 0 THEN 'removed'
           WHEN bool_and(n_before = n_after) THEN 'untouched'
           ELSE 'rewritten'
       END AS outcome
FROM copies GROUP BY territoryid
