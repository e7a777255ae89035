-- A version arrives with the first load whose source has it. Rows with a null key or date arrive with every load.
WITH loads(load_time) AS (
    VALUES (TIMESTAMP '2025-01-01'), (TIMESTAMP '2025-02-01'), (TIMESTAMP '2025-03-01')
), last_changes AS (
    SELECT * FROM source_changes JOIN loads ON committed_at < load_time
    WHERE source_table = 'customer' AND customerid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY load_time, customerid ORDER BY change_id DESC) = 1
), extracts AS (
    SELECT unnest((SELECT list(load_time) FROM loads)) AS load_time, * FROM src_customer
), sources AS (
    SELECT * FROM extracts ANTI JOIN last_changes USING (load_time, customerid)
    UNION ALL
    SELECT load_time, customerid, territoryid, accountnumber, customertype, rowguid, modifieddate
    FROM last_changes WHERE change_type <> 'delete'
)
SELECT * FROM sources ANTI JOIN bronze_customer USING (customerid, modifieddate)
QUALIFY customerid IS NULL OR modifieddate IS NULL
     OR load_time = min(load_time) OVER (PARTITION BY customerid, modifieddate)
