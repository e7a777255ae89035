SELECT * FROM bronze_customer
UNION ALL
SELECT * FROM src_customer ANTI JOIN bronze_customer USING (customerid, modifieddate)
