SELECT redeem_order_id, strftime(voucher_use_date, '%Y-%m-%d') AS voucher_use_date,
  CAST(redeem_point AS VARCHAR) AS redeem_point, CAST(qty AS VARCHAR) AS qty,
  CAST(sales_after_discount AS VARCHAR) AS sales_after_discount FROM fact
