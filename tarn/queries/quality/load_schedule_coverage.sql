-- `entity` names a row's key across the three tables. It is null if a part of the key is.
WITH changes AS (
    SELECT DISTINCT *, CASE source_table
        WHEN 'customer' THEN 'c' || customerid
        WHEN 'customeraddress' THEN customerid || '/' || addressid
        WHEN 'address' THEN 'a' || addressid
    END AS entity
    FROM source_changes
    WHERE entity IS NOT NULL
), scheduled AS (
    SELECT *, change_type <> 'delete' AS is_write, unnest([1, 24, 168]) AS every_hours FROM changes
), periods AS (
    SELECT *, max(change_id) OVER period AS last_id
    FROM scheduled WINDOW period AS (PARTITION BY entity, every_hours, floor(epoch(committed_at) / 3600 / every_hours))
), stored AS (
    SELECT 'c' || customerid AS entity, modifieddate FROM (FROM bronze_customer UNION FROM src_customer)
    UNION
    SELECT customerid || '/' || addressid, modifieddate FROM (FROM bronze_customeraddress UNION FROM src_customeraddress)
    UNION
    SELECT 'a' || addressid, modifieddate FROM (FROM bronze_address UNION FROM src_address)
), judged AS (
    SELECT *, is_write AND change_id = last_id AS is_seen,
           min(change_id) FILTER (is_write AND change_id = last_id)
               OVER (PARTITION BY entity, every_hours, modifieddate) AS first_seen
    FROM periods LEFT JOIN (SELECT *, true AS is_stored FROM stored) USING (entity, modifieddate)
)
SELECT source_table, every_hours, count(*) FILTER (is_write) AS write_count,
       count(*) FILTER (is_write AND change_id < last_id) AS missed_count,
       count(*) FILTER (is_seen AND modifieddate IS NOT NULL AND (is_stored OR change_id > first_seen))
           AS same_version_count
FROM judged GROUP BY ALL
