WITH customers AS (
    SELECT * FROM bronze_customer
    WHERE customerid IS NOT NULL AND modifieddate IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customerid, modifieddate
        ORDER BY territoryid DESC, accountnumber DESC, customertype DESC, rowguid DESC
    ) = 1
), addresses AS (
    SELECT * FROM bronze_address
    WHERE addressid IS NOT NULL AND modifieddate IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY addressid, modifieddate
        ORDER BY addressline1 DESC, addressline2 DESC, city DESC, stateprovinceid DESC, postalcode DESC, rowguid DESC
    ) = 1
)
SELECT l.customerid, l.addressid, l.addresstypeid, l.modifieddate,
       c.territoryid, c.modifieddate AS customer_modified,
       a.city, a.stateprovinceid, a.modifieddate AS address_modified
FROM bronze_customeraddress l
ASOF LEFT JOIN customers c ON l.customerid = c.customerid AND l.modifieddate >= c.modifieddate
ASOF LEFT JOIN addresses a ON l.addressid = a.addressid AND l.modifieddate >= a.modifieddate
