-- `entity` names a row's key across the three tables. It is null if a part of the key is.
WITH src AS (
    SELECT 'customer' AS source_table, 'c' || customerid AS entity, * FROM src_customer
    UNION ALL BY NAME
    SELECT 'customeraddress' AS source_table, customerid || '/' || addressid AS entity, * FROM src_customeraddress
    UNION ALL BY NAME
    SELECT 'address' AS source_table, 'a' || addressid AS entity, * FROM src_address
), trial AS (
    SELECT * FROM src
    QUALIFY source_table = 'customer' OR row_number() OVER (
        PARTITION BY source_table
        ORDER BY customerid, addressid, addresstypeid, addressline1, addressline2, city, stateprovinceid, postalcode,
                 rowguid, modifieddate
    ) <= 10
), history AS (
    SELECT * FROM trial
    UNION ALL
    SELECT * FROM src ANTI JOIN trial USING (entity, modifieddate)
), candidates AS (
    SELECT * FROM history
    WHERE entity IS NOT NULL
    QUALIFY modifieddate = max(modifieddate) OVER (PARTITION BY entity)
)
SELECT layer, source_table, customerid, addressid,
       coalesce(territoryid, addresstypeid, stateprovinceid) AS partition_value, rowguid, modifieddate
FROM (SELECT 'bronze' AS layer, * FROM history UNION ALL SELECT 'silver', * FROM candidates)
