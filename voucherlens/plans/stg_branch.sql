SELECT store_code, brand, store_name, store_type FROM branch
