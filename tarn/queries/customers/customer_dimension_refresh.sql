-- `entity` names a row's key across the three tables. It is null if a part of the key is.
WITH bronze AS (
    SELECT 'customer' AS source_table, 'c' || customerid AS entity, * FROM bronze_customer
    UNION ALL BY NAME
    SELECT 'customeraddress' AS source_table, customerid || '/' || addressid AS entity, * FROM bronze_customeraddress
    UNION ALL BY NAME
    SELECT 'address' AS source_table, 'a' || addressid AS entity, * FROM bronze_address
), silver AS (
    SELECT 'customer' AS source_table, 'c' || customerid AS entity, * FROM silver_customer
    UNION ALL BY NAME
    SELECT 'customeraddress' AS source_table, customerid || '/' || addressid AS entity, * FROM silver_customeraddress
    UNION ALL BY NAME
    SELECT 'address' AS source_table, 'a' || addressid AS entity, * FROM silver_address
), candidates AS (
    SELECT * FROM bronze
    WHERE entity IS NOT NULL
    QUALIFY modifieddate = max(modifieddate) OVER (PARTITION BY entity)
), single AS (
    SELECT * FROM candidates QUALIFY count(*) OVER (PARTITION BY entity) = 1
), merged AS (
    SELECT single.* FROM silver JOIN single USING (entity)
    UNION ALL
    SELECT * FROM silver ANTI JOIN single USING (entity)
    UNION ALL
    SELECT * FROM candidates ANTI JOIN silver USING (entity)
), settled AS (
    SELECT * FROM merged
    QUALIFY row_number() OVER (
        PARTITION BY entity
        ORDER BY modifieddate DESC, territoryid DESC, accountnumber DESC, customertype DESC, addresstypeid DESC,
                 addressline1 DESC, addressline2 DESC, city DESC, stateprovinceid DESC, postalcode DESC, rowguid DESC
    ) = 1
), customers AS (
    SELECT customerid, territoryid, accountnumber, customertype, rowguid, modifieddate
    FROM settled WHERE source_table = 'customer'
), links AS (
    SELECT customerid, addressid, addresstypeid, rowguid, modifieddate
    FROM settled WHERE source_table = 'customeraddress'
), addresses AS (
    SELECT addressid, addressline1, addressline2, city, stateprovinceid, postalcode, rowguid, modifieddate
    FROM settled WHERE source_table = 'address'
)
SELECT customerid, addressid, c.territoryid, c.accountnumber, c.customertype, l.addresstypeid,
       a.addressline1, a.addressline2, a.city, a.stateprovinceid, a.postalcode,
       greatest(c.modifieddate, l.modifieddate, a.modifieddate) AS last_modified
FROM customers c LEFT JOIN links l USING (customerid) LEFT JOIN addresses a USING (addressid)
