SELECT * FROM bronze_address
UNION ALL
SELECT * FROM src_address ANTI JOIN bronze_address USING (addressid, modifieddate)
