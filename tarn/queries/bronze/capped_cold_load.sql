SELECT * FROM src_customeraddress ORDER BY ALL NULLS LAST LIMIT 10
