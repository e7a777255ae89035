SELECT * FROM src_customeraddress
