SELECT store_code, ref_no, total_promo_discount FROM receipt_promo
