WITH deleted AS (
    (SELECT customerid FROM bronze_customer UNION SELECT customerid FROM silver_customer)
    EXCEPT
    SELECT customerid FROM src_customer
)
SELECT customerid,
       (SELECT count(*) FROM bronze_customer t WHERE t.customerid = d.customerid) AS bronze_customer_rows,
       (SELECT count(*) FROM silver_customer t WHERE t.customerid = d.customerid) AS silver_customer_rows,
       (SELECT count(*) FROM bronze_customeraddress t WHERE t.customerid = d.customerid) AS bronze_link_rows,
       (SELECT count(*) FROM silver_customeraddress t WHERE t.customerid = d.customerid) AS silver_link_rows
FROM deleted d WHERE customerid IS NOT NULL
