WITH history AS (
    SELECT unnest([TIMESTAMP '2023-04-01', TIMESTAMP '2023-10-01', TIMESTAMP '2024-04-01']) AS as_of, *
    FROM bronze_customer
)
SELECT * FROM history
WHERE customerid IS NOT NULL AND modifieddate <= as_of
QUALIFY modifieddate = max(modifieddate) OVER (PARTITION BY as_of, customerid)
