, by_store AS (
  SELECT store_code, COUNT(DISTINCT ref_no) AS receipts, CAST(SUM(voucher_discount) AS DECIMAL(18,4)) AS voucher_discount
  FROM stg_voucher_sales GROUP BY store_code),
receipt AS (SELECT DISTINCT store_code, ref_no FROM stg_voucher_sales),
promo AS (SELECT r.store_code, CAST(SUM(COALESCE(p.total_promo_discount, 0)) AS DECIMAL(18,4)) AS promo_discount
  FROM receipt r LEFT JOIN receipt_promo p ON p.store_code = r.store_code AND p.ref_no = r.ref_no GROUP BY r.store_code)
SELECT b.store_code, b.receipts, b.voucher_discount, COALESCE(p.promo_discount, 0) AS promo_discount
FROM by_store b LEFT JOIN promo p ON p.store_code IS NOT DISTINCT FROM b.store_code
