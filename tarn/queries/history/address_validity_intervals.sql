WITH versions AS (
    SELECT * FROM bronze_address
    WHERE addressid IS NOT NULL AND modifieddate IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY addressid, modifieddate
        ORDER BY addressline1 DESC, addressline2 DESC, city DESC, stateprovinceid DESC, postalcode DESC, rowguid DESC
    ) = 1
), openers AS (
    SELECT *, struct_pack(addressline1, addressline2, city, stateprovinceid, postalcode) AS place FROM versions
    QUALIFY place IS DISTINCT FROM lag(place) OVER (PARTITION BY addressid ORDER BY modifieddate)
)
SELECT addressid, row_number() OVER w AS interval_no, addressline1, addressline2, city, stateprovinceid, postalcode,
       modifieddate AS valid_from, lead(modifieddate) OVER w AS valid_to, valid_to IS NULL AS is_current
FROM openers WINDOW w AS (PARTITION BY addressid ORDER BY modifieddate)
