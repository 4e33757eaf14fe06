from pyspark.sql import functions as F
from voucherlens.jobs import mart
from voucherlens.plans.mart import FACT_COLUMNS


def test_fact_columns(spark, sf_small):
    fact = mart.voucher_performance(spark, sf_small)
    assert tuple(fact.columns) == FACT_COLUMNS
    assert fact.where(F.col("redeem_time").isNotNull() & (F.col("redeem_time") != "00:00:00")).count() == 0
