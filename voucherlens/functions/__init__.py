"""Column expressions used by the staging models, the fact and the report."""
from voucherlens.functions.columns import (ISO, MONTH_DAY_YEAR, format_date, format_time,
                                           round_money, safe_date, safe_divide,
                                           total_discount, trim_key, usage_status,
                                           zero_fill)

__all__ = ["ISO", "MONTH_DAY_YEAR", "format_date", "format_time",
           "round_money", "safe_date", "safe_divide",
           "total_discount", "trim_key", "usage_status", "zero_fill"]
