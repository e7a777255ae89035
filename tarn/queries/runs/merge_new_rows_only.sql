WITH silver AS (
    SELECT * FROM bronze_customeraddress
    WHERE customerid IS NOT NULL AND addressid IS NOT NULL
    QUALIFY modifieddate = max(modifieddate) OVER (PARTITION BY customerid, addressid)
), history AS (
    SELECT * FROM bronze_customeraddress
    UNION ALL
    SELECT * FROM src_customeraddress ANTI JOIN bronze_customeraddress USING (customerid, addressid, modifieddate)
), candidates AS (
    SELECT * FROM history
    WHERE customerid IS NOT NULL AND addressid IS NOT NULL
    QUALIFY modifieddate = max(modifieddate) OVER (PARTITION BY customerid, addressid)
), single AS (
    SELECT * FROM candidates QUALIFY count(*) OVER (PARTITION BY customerid, addressid) = 1
)
SELECT single.* FROM silver JOIN single USING (customerid, addressid)
UNION ALL
SELECT * FROM silver ANTI JOIN single USING (customerid, addressid)
UNION ALL
SELECT * FROM candidates ANTI JOIN silver USING (customerid, addressid)
