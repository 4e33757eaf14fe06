, receipts AS (
  SELECT store_code, ref_no, MAX(sales_after_discount) AS net, MIN(COALESCE(CASE WHEN regexp_full_match(transaction_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(try_strptime(transaction_date, '%Y-%m-%d') AS DATE) END,
      CASE WHEN regexp_full_match(transaction_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(transaction_date, '%m/%d/%Y') AS DATE) END)) AS sale_date
  FROM voucher_sales GROUP BY store_code, ref_no),
-- A fact row for each redemption, catalogue entry, code, sale, store entry and basket spelling that meet.
sale_rows AS (
  SELECT s.store_code, s.ref_no, s.transaction_id AS tid, s.voucher_discount, s.promotion_code_discount, s.sales_after_discount
  FROM stg_voucher_redemption r LEFT JOIN stg_voucher_history h ON h.voucher_id = r.voucher_id
  JOIN stg_voucher c ON c.cart_id = r.cart_id JOIN sales_promo s ON s.voucher_code = c.voucher_code
  LEFT JOIN stg_branch b ON b.store_code = s.store_code
  LEFT JOIN baskets bs ON regexp_replace(bs.transaction_id, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') = regexp_replace(s.transaction_id, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')),
parts AS (
  SELECT *, CAST(COALESCE(voucher_discount, 0) + promotion_code_discount AS DOUBLE) * CAST(sales_after_discount AS DOUBLE)
    / NULLIF(CAST(SUM(COALESCE(voucher_discount, 0) + promotion_code_discount) OVER (PARTITION BY tid) AS DOUBLE), 0) AS part,
    MIN(store_code) OVER (PARTITION BY tid) <> MAX(store_code) OVER (PARTITION BY tid) AS crosses
  FROM sale_rows),
per_receipt AS (
  SELECT store_code, ref_no, COUNT(part) AS parts, SUM(part) AS allocated, COUNT(*) FILTER (WHERE crosses) AS cross_rows
  FROM parts GROUP BY store_code, ref_no),
days AS (
  SELECT r.store_code, r.sale_date, COUNT(*) AS receipts, SUM(net) AS receipt_net,
    COALESCE(SUM(net) FILTER (WHERE COALESCE(parts, 0) = 0), 0) AS unallocated_net, COALESCE(SUM(allocated), 0) AS allocated_net,
    COALESCE(SUM(cross_rows), 0) AS cross_store_rows
  FROM receipts r LEFT JOIN per_receipt p ON p.store_code = r.store_code AND p.ref_no = r.ref_no
  GROUP BY r.store_code, r.sale_date)
SELECT store_code, sale_date, receipts, CAST(receipt_net AS DECIMAL(18,4)) AS receipt_net,
  CAST(unallocated_net AS DECIMAL(18,4)) AS unallocated_net, allocated_net,
  round(allocated_net - CAST(receipt_net - unallocated_net AS DOUBLE), 4) + 0.0 AS gap,
  CAST(cross_store_rows AS BIGINT) AS cross_store_rows
FROM days
