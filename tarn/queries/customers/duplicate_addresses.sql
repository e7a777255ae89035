WITH addresses AS (
    SELECT * FROM silver_address
    QUALIFY row_number() OVER (
        PARTITION BY addressid
        ORDER BY modifieddate DESC,
                 addressline1 DESC, addressline2 DESC, city DESC, stateprovinceid DESC, postalcode DESC, rowguid DESC
    ) = 1
), normalised AS (
    SELECT addressid, stateprovinceid,
           lower(trim(regexp_replace(coalesce(addressline1, ''), '[ \t\r\n]+', ' ', 'g'), ' ')) AS addressline1,
           lower(trim(regexp_replace(coalesce(addressline2, ''), '[ \t\r\n]+', ' ', 'g'), ' ')) AS addressline2,
           lower(trim(regexp_replace(coalesce(city, ''), '[ \t\r\n]+', ' ', 'g'), ' ')) AS city,
           lower(trim(regexp_replace(coalesce(postalcode, ''), '[ \t\r\n]+', ' ', 'g'), ' ')) AS postalcode
    FROM addresses
)
SELECT addressid, min(addressid) OVER place AS master_addressid, count(*) OVER place AS group_size
FROM normalised WHERE addressline1 <> ''
WINDOW place AS (PARTITION BY addressline1, addressline2, city, stateprovinceid, postalcode)
QUALIFY group_size > 1
