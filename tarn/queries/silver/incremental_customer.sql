WITH candidates AS (
    SELECT * FROM bronze_customer
    WHERE customerid IS NOT NULL
    QUALIFY modifieddate = max(modifieddate) OVER (PARTITION BY customerid)
), single AS (
    SELECT * FROM candidates QUALIFY count(*) OVER (PARTITION BY customerid) = 1
)
SELECT single.* FROM silver_customer JOIN single USING (customerid)
UNION ALL
SELECT * FROM silver_customer ANTI JOIN single USING (customerid)
UNION ALL
SELECT * FROM candidates ANTI JOIN silver_customer USING (customerid)
