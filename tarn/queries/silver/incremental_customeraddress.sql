WITH candidates AS (
    SELECT * FROM bronze_customeraddress
    WHERE customerid IS NOT NULL AND addressid IS NOT NULL
    QUALIFY modifieddate = max(modifieddate) OVER (PARTITION BY customerid, addressid)
), single AS (
    SELECT * FROM candidates QUALIFY count(*) OVER (PARTITION BY customerid, addressid) = 1
)
SELECT single.* FROM silver_customeraddress JOIN single USING (customerid, addressid)
UNION ALL
SELECT * FROM silver_customeraddress ANTI JOIN single USING (customerid, addressid)
UNION ALL
SELECT * FROM candidates ANTI JOIN silver_customeraddress USING (customerid, addressid)
