SELECT * FROM src_address EXCEPT SELECT * FROM bronze_address
