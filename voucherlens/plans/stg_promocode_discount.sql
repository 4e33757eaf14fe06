SELECT store_code, ref_no, promotion_code_discount FROM promocode_discount
