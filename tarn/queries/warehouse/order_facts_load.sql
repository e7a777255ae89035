SELECT l_orderkey, l_linenumber, o_orderdate::DATE AS order_date, o_custkey, l_partkey, l_suppkey,
       l_quantity, l_extendedprice, l_discount, c_mktsegment, p_brand, s_name,
       (o_custkey IS NOT NULL AND c_custkey IS NULL)::INT
           + (l_partkey IS NOT NULL AND p_partkey IS NULL)::INT
           + (l_suppkey IS NOT NULL AND s_suppkey IS NULL)::INT AS placeholder_count
FROM lineitem
LEFT JOIN orders ON o_orderkey = l_orderkey
LEFT JOIN customer ON c_custkey = o_custkey
LEFT JOIN part ON p_partkey = l_partkey
LEFT JOIN supplier ON s_suppkey = l_suppkey
