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
), newest_in_bronze AS (
    SELECT source_table, entity, max(modifieddate) AS in_bronze
    FROM bronze WHERE entity IS NOT NULL AND modifieddate IS NOT NULL GROUP BY ALL
), newest_in_silver AS (
    SELECT source_table, entity, max(modifieddate) AS in_silver FROM silver GROUP BY ALL
)
SELECT source_table,
       CASE
           WHEN in_silver IS NULL THEN 'only_bronze'
           WHEN in_bronze IS NULL THEN 'only_silver'
           WHEN in_silver < in_bronze THEN 'behind'
           WHEN in_silver = in_bronze THEN 'level'
           ELSE 'ahead'
       END AS finding,
       count(*) AS key_count, max(abs(epoch_us(in_bronze) - epoch_us(in_silver)) // 1000000) AS max_gap_seconds
FROM newest_in_bronze FULL JOIN newest_in_silver USING (source_table, entity)
GROUP BY ALL
