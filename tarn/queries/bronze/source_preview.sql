SELECT * FROM src_customer ORDER BY ALL NULLS LAST LIMIT 5
