WITH held AS (
    SELECT 'accountnumber' AS column_name, accountnumber AS identifier_value, customerid FROM src_customer
    UNION
    SELECT 'rowguid', lower(hex(rowguid)), customerid FROM src_customer
)
SELECT *, count(*) OVER (PARTITION BY column_name, identifier_value) AS customer_count
FROM held WHERE customerid IS NOT NULL AND identifier_value <> ''
QUALIFY customer_count > 1
