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
), silver AS (
    SELECT 'customer' AS source_table, 'c' || customerid AS entity, * FROM silver_customer
    UNION ALL BY NAME
    SELECT 'customeraddress' AS source_table, customerid || '/' || addressid AS entity, * FROM silver_customeraddress
    UNION ALL BY NAME
    SELECT 'address' AS source_table, 'a' || addressid AS entity, * FROM silver_address
), layers AS (
    SELECT 'src' AS layer, * FROM src UNION ALL SELECT 'bronze', * FROM bronze UNION ALL SELECT 'silver', * FROM silver
)
SELECT layer, source_table, coalesce(territoryid, addresstypeid, stateprovinceid) AS partition_value,
       count(*) AS row_count, count(DISTINCT entity) AS key_count,
       min(modifieddate) AS oldest, max(modifieddate) AS newest
FROM layers GROUP BY ALL
