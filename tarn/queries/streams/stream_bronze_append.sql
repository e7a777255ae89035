-- `entity` names a row's key across the three tables. It is null if a part of the key is.
WITH bronze AS (
    SELECT 'customer' AS source_table, 'c' || customerid AS entity, * FROM bronze_customer
    UNION ALL BY NAME
    SELECT 'customeraddress' AS source_table, customerid || '/' || addressid AS entity, * FROM bronze_customeraddress
    UNION ALL BY NAME
    SELECT 'address' AS source_table, 'a' || addressid AS entity, * FROM bronze_address
), writes AS (
    SELECT * FROM source_changes WHERE change_type IN ('insert', 'update')
), arrived AS (
    SELECT source_table, 'c' || customerid AS entity,
           customerid, territoryid, accountnumber, customertype, rowguid, modifieddate
    FROM writes WHERE source_table = 'customer'
    UNION ALL BY NAME
    SELECT source_table, customerid || '/' || addressid AS entity,
           customerid, addressid, addresstypeid, rowguid, modifieddate
    FROM writes WHERE source_table = 'customeraddress'
    UNION ALL BY NAME
    SELECT source_table, 'a' || addressid AS entity,
           addressid, addressline1, addressline2, city, stateprovinceid, postalcode, rowguid, modifieddate
    FROM writes WHERE source_table = 'address'
), usable AS (
    SELECT DISTINCT * FROM arrived WHERE entity IS NOT NULL AND modifieddate IS NOT NULL
)
SELECT source_table, customerid, addressid,
       coalesce(territoryid, addresstypeid, stateprovinceid) AS partition_value, rowguid, modifieddate
FROM usable ANTI JOIN bronze USING (entity, modifieddate)
