WITH unseen AS (
    SELECT * FROM src_customer EXCEPT SELECT * FROM bronze_customer
), versions AS (
    SELECT customerid, modifieddate, count(*) AS stored_rows FROM bronze_customer GROUP BY ALL
)
SELECT unseen.*, stored_rows FROM unseen JOIN versions USING (customerid, modifieddate)
