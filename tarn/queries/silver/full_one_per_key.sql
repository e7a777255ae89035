SELECT * FROM bronze_address
WHERE addressid IS NOT NULL AND modifieddate IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY addressid
    ORDER BY modifieddate DESC,
             addressline1 DESC, addressline2 DESC, city DESC, stateprovinceid DESC, postalcode DESC, rowguid DESC
) = 1
