SELECT CASE grouping(territoryid, stateprovinceid) WHEN 0 THEN 'state' WHEN 1 THEN 'territory' ELSE 'total' END
           AS grain,
       territoryid, stateprovinceid,
       count(DISTINCT customerid) AS customer_count, count(DISTINCT addressid) AS address_count
FROM (SELECT DISTINCT customerid, addressid FROM silver_customeraddress) l
JOIN (SELECT DISTINCT customerid, territoryid FROM silver_customer) c USING (customerid)
JOIN (SELECT DISTINCT addressid, stateprovinceid FROM silver_address) a USING (addressid)
GROUP BY ROLLUP (territoryid, stateprovinceid)
