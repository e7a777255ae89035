SELECT * FROM src_customeraddress s
ANTI JOIN bronze_customeraddress b
    ON s.customerid IS NOT DISTINCT FROM b.customerid
   AND s.addressid IS NOT DISTINCT FROM b.addressid
   AND s.modifieddate IS NOT DISTINCT FROM b.modifieddate
