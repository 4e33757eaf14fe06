SELECT vouchers, COUNT(*) AS purchases FROM (SELECT regexp_replace(transaction_id, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS t, COUNT(DISTINCT voucher_code) AS vouchers FROM voucher_sales WHERE transaction_id IS NOT NULL GROUP BY 1) GROUP BY vouchers
