, spellings AS (SELECT regexp_replace(transaction_id, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS tid, COUNT(*) AS n FROM baskets GROUP BY 1),
codes_of AS (SELECT r.cart_id, c.voucher_code FROM (SELECT DISTINCT cart_id FROM voucher_redemption) r
    JOIN (SELECT DISTINCT cart_id, voucher_code FROM voucher_code) c ON c.cart_id = r.cart_id)
SELECT redeem_order_id, COUNT(*) AS fact_rows,
  (SELECT COUNT(*) > 1 FROM voucher_redemption r WHERE r.cart_id = redeem_order_id) AS repeated_redemption,
  redeem_order_id IN (SELECT r.cart_id FROM voucher_redemption r WHERE r.cart_id IS NOT NULL AND r.voucher_id IN
    (SELECT voucher_id FROM voucher_history WHERE voucher_id IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1)) AS repeated_product,
  (SELECT COUNT(*) > 1 FROM voucher_code c WHERE c.cart_id = redeem_order_id) AS several_codes,
  redeem_order_id IN (SELECT cart_id FROM codes_of WHERE cart_id IS NOT NULL AND voucher_code IN
    (SELECT voucher_code FROM voucher_sales WHERE voucher_code IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1)) AS repeated_sale,
  redeem_order_id IN (SELECT k.cart_id FROM codes_of k JOIN voucher_sales s ON s.voucher_code = k.voucher_code
    JOIN spellings b ON b.tid = regexp_replace(s.transaction_id, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') WHERE b.n > 1 AND k.cart_id IS NOT NULL) AS repeated_basket
FROM fact WHERE redeem_order_id IS NOT NULL GROUP BY redeem_order_id HAVING COUNT(*) > 1
