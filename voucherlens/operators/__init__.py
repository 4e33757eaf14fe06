"""Generic DataFrame operators. They take column names as arguments and know
nothing about vouchers; each is written to survive skewed keys."""

from voucherlens.operators.allocation import allocate, group_total
from voucherlens.operators.joins import broadcast_if_small
from voucherlens.operators.latest import latest_record, version_rank
from voucherlens.operators.skew import balanced_join

__all__ = ["allocate", "balanced_join", "broadcast_if_small",
           "group_total", "latest_record",
           "version_rank"]
