SELECT * FROM bronze_customeraddress
UNION ALL
SELECT * FROM src_customeraddress ANTI JOIN bronze_customeraddress USING (customerid, addressid, modifieddate)
