SELECT s.transaction_id, s.store_code, s.ref_no, s.voucher_code FROM voucher_sales s WHERE NOT EXISTS (SELECT 1 FROM voucher_code k WHERE k.voucher_code = s.voucher_code)
