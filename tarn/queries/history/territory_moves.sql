WITH versions AS (
    SELECT customerid, modifieddate, max(territoryid) AS territoryid
    FROM bronze_customer WHERE customerid IS NOT NULL AND modifieddate IS NOT NULL GROUP BY ALL
), moves AS (
    SELECT customerid, modifieddate, lag(territoryid) OVER w AS from_territoryid, territoryid AS to_territoryid
    FROM versions WINDOW w AS (PARTITION BY customerid ORDER BY modifieddate)
    QUALIFY row_number() OVER w > 1 AND from_territoryid IS DISTINCT FROM to_territoryid
)
SELECT date_trunc('month', modifieddate)::DATE AS move_month, from_territoryid, to_territoryid,
       count(*) AS move_count, count(DISTINCT customerid) AS customer_count
FROM moves GROUP BY ALL
