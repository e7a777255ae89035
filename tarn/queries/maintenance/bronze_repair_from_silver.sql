SELECT DISTINCT * FROM silver_customeraddress
ANTI JOIN bronze_customeraddress USING (customerid, addressid, modifieddate)
