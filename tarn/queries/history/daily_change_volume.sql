-- `entity` names a row's key across the three tables. It is null if a part of the key is.
WITH bronze AS (
    SELECT 'customer' AS source_table, 'c' || customerid AS entity, * FROM bronze_customer
    UNION ALL BY NAME
    SELECT 'customeraddress' AS source_table, customerid || '/' || addressid AS entity, * FROM bronze_customeraddress
    UNION ALL BY NAME
    SELECT 'address' AS source_table, 'a' || addressid AS entity, * FROM bronze_address
), versions AS (
    SELECT DISTINCT source_table, entity, modifieddate, min(modifieddate) OVER (PARTITION BY entity) AS earliest
    FROM bronze WHERE entity IS NOT NULL AND modifieddate IS NOT NULL
), daily AS (
    SELECT source_table, modifieddate::DATE AS change_day, count(*) AS version_count,
           count(DISTINCT entity) AS changed_keys, count(*) FILTER (modifieddate = earliest) AS new_keys
    FROM versions GROUP BY ALL
)
SELECT *, (
    SELECT coalesce(sum(version_count), 0)::BIGINT FROM daily p
    WHERE p.source_table = d.source_table AND p.change_day BETWEEN d.change_day - 28 AND d.change_day - 1
) AS prior_28d_versions
FROM daily d
