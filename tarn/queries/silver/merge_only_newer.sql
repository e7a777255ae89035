WITH candidates AS (
    SELECT * FROM bronze_customeraddress
    WHERE customerid IS NOT NULL AND addressid IS NOT NULL AND modifieddate IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customerid, addressid
        ORDER BY modifieddate DESC,
                 addresstypeid DESC, rowguid DESC
    ) = 1
)
SELECT c.* FROM silver_customeraddress s JOIN candidates c USING (customerid, addressid)
WHERE c.modifieddate > s.modifieddate
UNION ALL
SELECT s.* FROM silver_customeraddress s LEFT JOIN candidates c USING (customerid, addressid)
WHERE c.modifieddate IS NULL OR c.modifieddate <= s.modifieddate
UNION ALL
SELECT * FROM candidates ANTI JOIN silver_customeraddress USING (customerid, addressid)
