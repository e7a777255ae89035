-- `entity` names a row's key across the three tables. It is null if a part of the key is.
WITH src AS (
    SELECT 'customer' AS source_table, 'c' || customerid AS entity, * FROM src_customer
    UNION ALL BY NAME
    SELECT 'customeraddress' AS source_table, customerid || '/' || addressid AS entity, * FROM src_customeraddress
    UNION ALL BY NAME
    SELECT 'address' AS source_table, 'a' || addressid AS entity, * FROM src_address
), bronze AS (
    SELECT 'customer' AS source_table, 'c' || customerid AS entity, * FROM bronze_customer
    UNION ALL BY NAME
    SELECT 'customeraddress' AS source_table, customerid || '/' || addressid AS entity, * FROM bronze_customeraddress
    UNION ALL BY NAME
    SELECT 'address' AS source_table, 'a' || addressid AS entity, * FROM bronze_address
), erased AS (
    SELECT customerid FROM bronze_customer EXCEPT SELECT customerid FROM src_customer
), placed AS (
    SELECT CASE
        WHEN entity IS NOT NULL AND modifieddate
            < max(modifieddate) FILTER (modifieddate <= TIMESTAMP '2024-01-01') OVER (PARTITION BY entity)
        THEN 'archive' ELSE 'bronze' END AS kept_in, *
    FROM bronze
    UNION
    SELECT 'bronze', * FROM src ANTI JOIN bronze USING (entity, modifieddate)
)
SELECT kept_in, source_table, customerid, addressid,
       coalesce(territoryid, addresstypeid, stateprovinceid) AS partition_value, rowguid, modifieddate
FROM placed ANTI JOIN erased USING (customerid)
