SELECT voucher_id, COUNT(*) AS redemptions FROM voucher_redemption r WHERE voucher_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM voucher_history h WHERE h.voucher_id = r.voucher_id) GROUP BY voucher_id
