-- The sketch only names suspects, which are then counted exactly.
SELECT column_name, id_value, count(*) AS approx_rows
FROM (UNPIVOT bronze_customeraddress ON customerid, addressid INTO NAME column_name VALUE id_value)
GROUP BY ALL HAVING 100 * count(*) >= (SELECT count(*) FROM bronze_customeraddress)
