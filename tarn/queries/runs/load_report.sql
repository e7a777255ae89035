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
), history AS (
    SELECT * FROM bronze
    UNION ALL
    SELECT * FROM src ANTI JOIN bronze USING (entity, modifieddate)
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
), counted AS (
    SELECT source_table, 'source_rows' AS figure FROM src
    UNION ALL SELECT source_table, 'bronze_before' FROM bronze
    UNION ALL SELECT source_table, 'appended_rows' FROM src ANTI JOIN bronze USING (entity, modifieddate)
    UNION ALL SELECT source_table, 'bronze_after' FROM history
    UNION ALL SELECT source_table, 'silver_before' FROM silver
    UNION ALL SELECT source_table, 'inserted_rows' FROM candidates ANTI JOIN silver USING (entity)
    UNION ALL SELECT source_table, 'updated_rows' FROM silver SEMI JOIN single USING (entity)
    UNION ALL SELECT source_table, 'conflict_keys' FROM candidates SEMI JOIN silver USING (entity)
              GROUP BY source_table, entity HAVING count(*) > 1
    UNION ALL SELECT source_table, 'silver_after' FROM merged
)
SELECT source_table,
       count(*) FILTER (figure = 'source_rows') AS source_rows,
       count(*) FILTER (figure = 'bronze_before') AS bronze_before,
       count(*) FILTER (figure = 'appended_rows') AS appended_rows,
       count(*) FILTER (figure = 'bronze_after') AS bronze_after,
       count(*) FILTER (figure = 'silver_before') AS silver_before,
       count(*) FILTER (figure = 'inserted_rows') AS inserted_rows,
       count(*) FILTER (figure = 'updated_rows') AS updated_rows,
       count(*) FILTER (figure = 'conflict_keys') AS conflict_keys,
       count(*) FILTER (figure = 'silver_after') AS silver_after
FROM (VALUES ('customer'), ('customeraddress'), ('address')) t(source_table) LEFT JOIN counted USING (source_table)
GROUP BY source_table
