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
), candidates AS (
    SELECT * FROM src
    WHERE entity IS NOT NULL
    QUALIFY modifieddate = max(modifieddate) OVER (PARTITION BY entity)
), states AS (
    SELECT 'bronze' AS layer, false AS is_after, * FROM bronze
    UNION ALL SELECT 'bronze', true, * FROM src
    UNION ALL SELECT 'silver', false, * FROM silver
    UNION ALL SELECT 'silver', true, * FROM candidates
)
SELECT layer, source_table, coalesce(territoryid, addresstypeid, stateprovinceid) AS partition_value,
       count(*) FILTER (NOT is_after) AS rows_before, count(*) FILTER (is_after) AS rows_after,
       max(modifieddate) FILTER (is_after) AS newest_after
FROM states GROUP BY ALL
