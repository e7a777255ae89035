SELECT * FROM lineitem
WHERE l_partkey IS NOT NULL AND l_suppkey IS NOT NULL
QUALIFY l_shipdate = max(l_shipdate) OVER (PARTITION BY l_partkey, l_suppkey)
