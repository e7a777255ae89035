SELECT * FROM src_customer
WHERE modifieddate > (SELECT coalesce(max(modifieddate), '-infinity') FROM bronze_customer)
