SELECT * FROM bronze_address
WHERE addressid IS NOT NULL
QUALIFY modifieddate = max(modifieddate) OVER (PARTITION BY addressid)
