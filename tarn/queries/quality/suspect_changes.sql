-- `entity` names a row's key across the three tables. It is null if a part of the key is.
WITH src AS (
    SELECT 'customer' AS source_table, 'c' || customerid AS entity, * FROM src_customer
    UNION ALL BY NAME
    SELECT 'customeraddress' AS source_table, customerid || '/' || addressid AS entity, * FROM src_customeraddress
    UNION ALL BY NAME
    SELECT 'address' AS source_table, 'a' || addressid AS entity, * FROM src_address
), changes AS (
    SELECT DISTINCT *, CASE source_table
        WHEN 'customer' THEN 'c' || customerid
        WHEN 'customeraddress' THEN customerid || '/' || addressid
        WHEN 'address' THEN 'a' || addressid
    END AS entity
    FROM source_changes
    WHERE entity IS NOT NULL
), states AS (
    SELECT * FROM changes
    UNION ALL BY NAME
    SELECT entity, 'extract' AS change_type, max(modifieddate) AS modifieddate FROM src GROUP BY entity
), followed AS (
    SELECT *, lag(change_type, 1, 'delete') OVER w <> 'delete' AS lived, lag(modifieddate) OVER w AS previous_version
    FROM states WINDOW w AS (PARTITION BY entity ORDER BY change_id NULLS FIRST)
)
SELECT source_table,
       if(source_table = 'address', NULL, customerid) AS customerid,
       if(source_table = 'customer', NULL, addressid) AS addressid,
       change_id, change_type, modifieddate, previous_version,
       CASE
           WHEN change_type = 'insert' AND lived THEN 'key_exists'
           WHEN change_type <> 'insert' AND NOT lived THEN 'key_missing'
           WHEN change_type = 'delete' THEN NULL
           WHEN modifieddate IS NULL THEN 'undated'
           WHEN modifieddate = previous_version THEN 'same_version'
           WHEN modifieddate < previous_version THEN 'older_version'
       END AS finding
FROM followed WHERE change_id IS NOT NULL AND finding IS NOT NULL
