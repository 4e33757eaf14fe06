, vouchers AS (
  SELECT redeem_voucher_id, redeem_voucher_code, CAST(MIN(redeem_date) AS DATE) AS start,
    bool_or(voucher_status = 'voucher_used') AS used, COALESCE(MAX(redeem_point), 0) AS points,
    MIN(voucher_use_date) FILTER (WHERE voucher_status = 'voucher_used') AS use_day
  FROM fact WHERE redeem_voucher_code IS NOT NULL GROUP BY ALL),
known AS (SELECT * FROM vouchers WHERE start IS NOT NULL AND NOT (used AND use_day IS NULL)),
open_now AS (
  SELECT redeem_voucher_id, least((DATE '2026-02-28' - start) // 30, 6) AS age_band, COUNT(*) AS open_vouchers, SUM(points) AS open_points
  FROM known WHERE start <= DATE '2026-02-28' AND (use_day IS NULL OR use_day > DATE '2026-02-28') GROUP BY ALL),
open_before AS (
  SELECT redeem_voucher_id, least((DATE '2025-11-30' - start) // 30, 6) AS age_band, COUNT(*) AS past_open,
    COUNT(*) FILTER (WHERE use_day <= DATE '2026-02-28') AS past_used
  FROM known WHERE start <= DATE '2025-11-30' AND (use_day IS NULL OR use_day > DATE '2025-11-30') GROUP BY ALL)
SELECT n.redeem_voucher_id, CAST(n.age_band AS INTEGER) AS age_band, open_vouchers, CAST(open_points AS BIGINT) AS open_points,
  COALESCE(past_open, 0) AS past_open, COALESCE(past_used, 0) AS past_used, open_vouchers * past_used / past_open AS expected_uses
FROM open_now n LEFT JOIN open_before b
  ON b.redeem_voucher_id IS NOT DISTINCT FROM n.redeem_voucher_id AND b.age_band = n.age_band
