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
), versions AS (
    SELECT layer, source_table, entity, modifieddate, entity IS NOT NULL AND modifieddate IS NOT NULL AS usable,
           count(*) AS n, count(DISTINCT whole_row) AS variants
    FROM layers whole_row GROUP BY ALL
), with_key_rows AS (
    SELECT *, sum(n) FILTER (usable) OVER (PARTITION BY layer, entity) AS key_rows FROM versions
), all_tables AS (
    SELECT unnest(['src', 'bronze', 'silver']) AS layer, source_table
    FROM (VALUES ('customer'), ('customeraddress'), ('address')) t(source_table)
)
SELECT layer, source_table,
       coalesce(sum(n), 0)::BIGINT AS row_count,
       coalesce(sum(n) FILTER (entity IS NULL), 0)::BIGINT AS null_key_rows,
       coalesce(sum(n) FILTER (entity IS NOT NULL AND modifieddate IS NULL), 0)::BIGINT AS null_version_rows,
       count(DISTINCT entity) FILTER (usable) AS key_count,
       count(*) FILTER (usable) AS version_count,
       coalesce(sum(n - variants) FILTER (usable), 0)::BIGINT AS surplus_rows,
       count(*) FILTER (usable AND variants > 1) AS tied_versions,
       coalesce(max(key_rows), 0)::BIGINT AS max_key_rows
FROM all_tables LEFT JOIN with_key_rows USING (layer, source_table)
GROUP BY layer, source_table
