WITH cells AS (
    SELECT 'customer' AS source_table, cell.*
    FROM src_customer, LATERAL (VALUES
        ('customerid', customerid::VARCHAR, NULL),
        ('territoryid', territoryid::VARCHAR, NULL),
        ('accountnumber', accountnumber::VARCHAR, length(accountnumber)),
        ('customertype', customertype::VARCHAR, length(customertype)),
        ('rowguid', rowguid::VARCHAR, octet_length(rowguid)),
        ('modifieddate', modifieddate::VARCHAR, NULL)
    ) cell(column_name, content, size)
    UNION ALL
    SELECT 'customeraddress' AS source_table, cell.*
    FROM src_customeraddress, LATERAL (VALUES
        ('customerid', customerid::VARCHAR, NULL),
        ('addressid', addressid::VARCHAR, NULL),
        ('addresstypeid', addresstypeid::VARCHAR, NULL),
        ('rowguid', rowguid::VARCHAR, octet_length(rowguid)),
        ('modifieddate', modifieddate::VARCHAR, NULL)
    ) cell(column_name, content, size)
    UNION ALL
    SELECT 'address' AS source_table, cell.*
    FROM src_address, LATERAL (VALUES
        ('addressid', addressid::VARCHAR, NULL),
        ('addressline1', addressline1::VARCHAR, length(addressline1)),
        ('addressline2', addressline2::VARCHAR, length(addressline2)),
        ('city', city::VARCHAR, length(city)),
        ('stateprovinceid', stateprovinceid::VARCHAR, NULL),
        ('postalcode', postalcode::VARCHAR, length(postalcode)),
        ('rowguid', rowguid::VARCHAR, octet_length(rowguid)),
        ('modifieddate', modifieddate::VARCHAR, NULL)
    ) cell(column_name, content, size)
), counted AS (
    SELECT source_table, column_name, content, count(*) AS n, max(size) AS size FROM cells GROUP BY ALL
), all_columns AS (
    SELECT 'customer' AS source_table, column_name FROM (DESCRIBE src_customer)
    UNION ALL SELECT 'customeraddress', column_name FROM (DESCRIBE src_customeraddress)
    UNION ALL SELECT 'address', column_name FROM (DESCRIBE src_address)
)
SELECT source_table, column_name,
       coalesce(sum(n), 0)::BIGINT AS row_count,
       coalesce(max(n) FILTER (content IS NULL), 0) AS null_count,
       count(content) AS distinct_count,
       coalesce(max(n) FILTER (content IS NOT NULL), 0) AS top_count,
       max(size) AS max_length
FROM all_columns LEFT JOIN counted USING (source_table, column_name)
GROUP BY source_table, column_name
