WITH last_changes AS (
    SELECT * FROM source_changes
    WHERE source_table = 'customeraddress' AND customerid IS NOT NULL AND addressid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customerid, addressid ORDER BY change_id DESC) = 1
)
SELECT * FROM src_customeraddress ANTI JOIN last_changes USING (customerid, addressid)
UNION ALL
SELECT customerid, addressid, addresstypeid, rowguid, modifieddate FROM last_changes WHERE change_type <> 'delete'
