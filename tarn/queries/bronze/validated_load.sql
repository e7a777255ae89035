WITH checked AS (
    SELECT *,
           CASE
               WHEN addressid IS NULL THEN 'null_key'
               WHEN modifieddate IS NULL THEN 'null_version'
               WHEN rowguid IS NULL OR octet_length(rowguid) <> 16 THEN 'bad_rowguid'
           END AS fault,
           row_number() OVER (PARTITION BY whole_row) AS copy_no
    FROM src_address whole_row
), variants AS (
    SELECT addressid, modifieddate, count(*) AS variants FROM checked WHERE fault IS NULL AND copy_no = 1 GROUP BY ALL
)
SELECT addressid, addressline1, addressline2, city, stateprovinceid, postalcode, rowguid, modifieddate,
       CASE
           WHEN fault IS NOT NULL THEN fault
           WHEN variants > 1 THEN 'tied_version'
           WHEN copy_no > 1 THEN 'repeat'
           ELSE 'accepted'
       END AS outcome
FROM checked LEFT JOIN variants USING (addressid, modifieddate)
