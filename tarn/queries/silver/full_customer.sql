SELECT * FROM bronze_customer
WHERE customerid IS NOT NULL
QUALIFY modifieddate = max(modifieddate) OVER (PARTITION BY customerid)
