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
), stored_keys AS (
    SELECT entity, count(*) AS stored_rows FROM silver GROUP BY entity
)
SELECT source_table, customerid, addressid, modifieddate,
       count(*) AS candidate_rows, count(DISTINCT candidate) AS distinct_rows, stored_rows
FROM candidates candidate JOIN stored_keys USING (entity)
GROUP BY ALL HAVING count(*) > 1
