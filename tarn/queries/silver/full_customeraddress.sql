SELECT * FROM bronze_customeraddress
WHERE customerid IS NOT NULL AND addressid IS NOT NULL
QUALIFY modifieddate = max(modifieddate) OVER (PARTITION BY customerid, addressid)
