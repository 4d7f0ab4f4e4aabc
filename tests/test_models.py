"""Learned jobs: held-out accuracy of the bot scorer, shape of the behaviour clusters."""

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from accesslens.operators import models as M
from accesslens.plans import inputs as I
from accesslens.plans import jobs as J
from tests.conftest import scale_dir


def test_bot_model_generalises(spark):
    folder = scale_dir("sf0.01")
    data = M.bot_labels(M.request_features(I.requests(spark, folder)), I.rules(spark, folder))
    data = data.filter(F.col("label").isNotNull()).cache()
    train, held_out = data.randomSplit([0.7, 0.3], seed=3)
    model = M.train_bot_model(train)
    scored = model.transform(held_out).withColumn("score", vector_to_array("probability")[1])
    auc = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label").evaluate(scored)
    assert auc > 0.85
    data.unpersist()


def test_scores_cover_user_and_unlabelled(spark):
    out = J.bot_score_model(spark, scale_dir("sf0.001"))
    labels = {r.rule_label for r in out.select("rule_label").distinct().collect()}
    assert labels <= {"User", "unlabelled"}
    assert out.filter((F.col("bot_score") < 0) | (F.col("bot_score") > 1)).count() == 0


def test_behaviour_clusters(spark):
    out = J.client_behavior_clusters(spark, scale_dir("sf0.001"))
    assert out.count() == out.select("clientip").distinct().count()
    assert out.select("cluster").distinct().count() > 1
