SELECT * FROM voucher_redemption
