WITH pending AS (
    SELECT * FROM src_customeraddress ANTI JOIN bronze_customeraddress USING (customerid, addressid, modifieddate)
), newest AS (
    SELECT customerid, addressid, max(modifieddate) AS stored_newest FROM bronze_customeraddress GROUP BY ALL
)
SELECT pending.*, stored_newest,
       CASE
           WHEN customerid IS NULL OR addressid IS NULL OR modifieddate IS NULL THEN 'unmatchable'
           WHEN stored_newest IS NULL THEN 'new_key'
           WHEN modifieddate > stored_newest THEN 'newer'
           ELSE 'late'
       END AS reason
FROM pending LEFT JOIN newest USING (customerid, addressid)
