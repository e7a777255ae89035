WITH versions AS (
    SELECT * FROM bronze_address
    WHERE addressid IS NOT NULL AND modifieddate IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY addressid, modifieddate
        ORDER BY addressline1 DESC, addressline2 DESC, city DESC, stateprovinceid DESC, postalcode DESC, rowguid DESC
    ) = 1
), fields AS (
    SELECT addressid, modifieddate,
           unnest(['addressline1', 'addressline2', 'city', 'stateprovinceid', 'postalcode']) AS column_name,
           unnest([addressline1, addressline2, city, stateprovinceid::VARCHAR, postalcode]) AS new_value
    FROM versions
)
SELECT addressid, modifieddate, column_name, lag(modifieddate) OVER w AS previous_modified,
       lag(new_value) OVER w AS old_value, new_value
FROM fields WINDOW w AS (PARTITION BY addressid, column_name ORDER BY modifieddate)
QUALIFY previous_modified IS NOT NULL AND old_value IS DISTINCT FROM new_value
