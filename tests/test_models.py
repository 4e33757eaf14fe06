"""The use-propensity model, measured on carts it never saw."""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from voucherlens.plans.propensity import cart_labels, spread_carts, use_propensity
from voucherlens.sources.tables import load_raw_tables


def test_propensity_ranks_recent_carts(spark, sf_mid):
    raw = load_raw_tables(spark, sf_mid)
    scored = use_propensity(raw).cache()
    assert scored.count() == scored.select("cart_id").distinct().count()
    assert scored.where((F.col("p_used") < 0) | (F.col("p_used") > 1)).count() == 0
    truth = cart_labels(raw)
    joined = (scored.join(truth, "cart_id", "left")
              .withColumn("label", F.coalesce("label", F.lit(0)).cast("double")))
    auc = BinaryClassificationEvaluator(rawPredictionCol="p_used", labelCol="label").evaluate(joined)
    assert auc >= 0.62


def test_a_task_holds_a_bounded_number_of_training_carts(spark):
    carts = spark.range(10_000).withColumnRenamed("id", "cart_id").coalesce(1)
    spread = spread_carts(carts, 10_000, per_task=1_000)
    sizes = [r["count"] for r in spread.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 10_000 and max(sizes) < 1_500
    assert spread_carts(carts, 10_000).rdd.getNumPartitions() == 1
