SELECT * FROM src_address
