WITH links AS (
    SELECT customerid, addressid,
           customerid NOT IN (SELECT customerid FROM silver_customer) AS customer_missing,
           addressid NOT IN (SELECT addressid FROM silver_address) AS address_missing,
           count(*) AS link_rows, max(modifieddate) AS last_modified
    FROM silver_customeraddress GROUP BY customerid, addressid
)
SELECT * FROM links WHERE customer_missing OR address_missing
