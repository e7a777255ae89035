WITH inserts AS (
    SELECT DISTINCT * FROM source_changes WHERE change_type = 'insert'
)
SELECT l.change_id AS link_change_id, c.change_id AS customer_change_id, a.change_id AS address_change_id,
       l.customerid, l.addressid, l.addresstypeid, c.territoryid, a.stateprovinceid,
       greatest(l.committed_at, c.committed_at, a.committed_at) AS completed_at
FROM inserts l
JOIN inserts c ON c.source_table = 'customer' AND c.customerid = l.customerid
JOIN inserts a ON a.source_table = 'address' AND a.addressid = l.addressid
WHERE l.source_table = 'customeraddress'
  AND c.committed_at BETWEEN l.committed_at - INTERVAL 1 HOUR AND l.committed_at + INTERVAL 1 HOUR
  AND a.committed_at BETWEEN l.committed_at - INTERVAL 1 HOUR AND l.committed_at + INTERVAL 1 HOUR
