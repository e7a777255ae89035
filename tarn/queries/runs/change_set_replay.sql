-- `entity` names a row's key across the three tables. It is null if a part of the key is.
WITH src AS (
    SELECT 'customer' AS source_table, 'c' || customerid AS entity, * FROM src_customer
    UNION ALL BY NAME
    SELECT 'customeraddress' AS source_table, customerid || '/' || addressid AS entity, * FROM src_customeraddress
    UNION ALL BY NAME
    SELECT 'address' AS source_table, 'a' || addressid AS entity, * FROM src_address
), inserts AS (
    SELECT DISTINCT * FROM source_changes WHERE change_type = 'insert'
), inserted AS (
    SELECT source_table, 'c' || customerid AS entity,
           customerid, territoryid, accountnumber, customertype, rowguid, modifieddate
    FROM inserts WHERE source_table = 'customer'
    UNION ALL BY NAME
    SELECT source_table, customerid || '/' || addressid AS entity,
           customerid, addressid, addresstypeid, rowguid, modifieddate
    FROM inserts WHERE source_table = 'customeraddress'
    UNION ALL BY NAME
    SELECT source_table, 'a' || addressid AS entity,
           addressid, addressline1, addressline2, city, stateprovinceid, postalcode, rowguid, modifieddate
    FROM inserts WHERE source_table = 'address'
), enlarged AS (
    SELECT * FROM src UNION ALL BY NAME SELECT * FROM inserted
), appended AS (
    SELECT * FROM enlarged ANTI JOIN src USING (entity, modifieddate)
), history AS (
    SELECT * FROM src UNION ALL SELECT * FROM appended
), silver AS (
    SELECT * FROM src
    WHERE entity IS NOT NULL
    QUALIFY modifieddate = max(modifieddate) OVER (PARTITION BY entity)
), candidates AS (
    SELECT * FROM history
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
), gained AS (
    SELECT * FROM merged EXCEPT ALL SELECT * FROM silver
)
SELECT layer, source_table, customerid, addressid,
       coalesce(territoryid, addresstypeid, stateprovinceid) AS partition_value, rowguid, modifieddate
FROM (SELECT 'bronze' AS layer, * FROM appended UNION ALL SELECT 'silver', * FROM gained)
