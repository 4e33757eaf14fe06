SELECT voucher_id, voucher_name, promotion_name_en FROM voucher_history
