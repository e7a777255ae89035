WITH customers AS (
    SELECT * FROM silver_customer
    QUALIFY row_number() OVER (
        PARTITION BY customerid
        ORDER BY modifieddate DESC,
                 territoryid DESC, accountnumber DESC, customertype DESC, rowguid DESC
    ) = 1
), links AS (
    SELECT * FROM silver_customeraddress
    QUALIFY row_number() OVER (
        PARTITION BY customerid, addressid
        ORDER BY modifieddate DESC,
                 addresstypeid DESC, rowguid DESC
    ) = 1
), addresses AS (
    SELECT * FROM silver_address
    QUALIFY row_number() OVER (
        PARTITION BY addressid
        ORDER BY modifieddate DESC,
                 addressline1 DESC, addressline2 DESC, city DESC, stateprovinceid DESC, postalcode DESC, rowguid DESC
    ) = 1
)
SELECT customerid, addressid, c.territoryid, c.accountnumber, c.customertype, l.addresstypeid,
       a.addressline1, a.addressline2, a.city, a.stateprovinceid, a.postalcode,
       greatest(c.modifieddate, l.modifieddate, a.modifieddate) AS last_modified
FROM customers c LEFT JOIN links l USING (customerid) LEFT JOIN addresses a USING (addressid)
