SELECT * FROM src_customer
