SELECT regexp_replace(transaction_id, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS trimmed_id, COUNT(DISTINCT transaction_id) AS spellings FROM bucket_sales WHERE transaction_id IS NOT NULL GROUP BY 1 HAVING COUNT(DISTINCT transaction_id) >= 2
