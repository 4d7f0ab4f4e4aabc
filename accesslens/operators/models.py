"""Learned views of traffic, trained and applied with Spark ML.

``bot_scores`` learns from the signature labels which requests look like
bots, using only general features of the agent and request text and of the
sending client's behaviour (never the signature strings themselves as
features), and scores requests the signatures call User or leave
unlabelled: a high score flags an agent the signatures miss.

``client_behavior_clusters`` groups client addresses by behaviour (rate,
error share, path variety, hours active, bot share) with k-means over
standardised features, to surface unknown crawler and attacker groups.

Both train distributed (tree aggregation over partitions); no row set is
collected to the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, RegexTokenizer, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accesslens.functions.timeparse import event_time, truncated
from accesslens.operators.classify import Rule, any_rule

NUMERIC_FEATURES = ["ua_length", "ua_digits", "ua_no_mozilla", "ua_quoted", "req_length", "req_depth",
                    "req_has_query", "client_hits_log", "client_paths_share", "client_agents"]


def _client_stats(requests: DataFrame) -> DataFrame:
    return (requests.groupBy(F.col("geoip.ip").alias("_ip"))
            .agg(F.count(F.lit(1)).alias("_hits"), F.count_distinct("request").alias("_paths"),
                 F.count_distinct("user_agent").alias("_agents")))


def request_features(requests: DataFrame) -> DataFrame:
    """Agent, request and client features of each distinct request."""
    ua = F.coalesce(F.col("user_agent"), F.lit(""))
    req = F.coalesce(F.col("request"), F.lit(""))
    stats = _client_stats(requests)
    joined = requests.join(stats, requests["geoip.ip"] == stats["_ip"], "left")
    return joined.select(
        *requests.columns,
        F.length(ua).cast("double").alias("ua_length"),
        F.length(F.regexp_replace(ua, r"[^0-9]", "")).cast("double").alias("ua_digits"),
        (~ua.contains("Mozilla")).cast("double").alias("ua_no_mozilla"),
        ua.startswith('"').cast("double").alias("ua_quoted"),
        F.length(req).cast("double").alias("req_length"),
        F.size(F.split(F.substring_index(req, "?", 1), "/")).cast("double").alias("req_depth"),
        req.contains("?").cast("double").alias("req_has_query"),
        F.log1p(F.col("_hits")).alias("client_hits_log"),
        (F.col("_paths") / F.col("_hits")).alias("client_paths_share"),
        F.col("_agents").cast("double").alias("client_agents"),
        F.lower(ua).alias("ua_text"))


def bot_labels(requests: DataFrame, rules: list[Rule]) -> DataFrame:
    """label 1.0 for Search or Hack, 0.0 for User, NULL for requests no rule decides."""
    s, h = any_rule(rules, "Search"), any_rule(rules, "Hack")
    label = F.when(s | h, F.lit(1.0)).when(~(s | h), F.lit(0.0))
    return requests.withColumn("label", label)


def bot_pipeline(features: int = 1 << 10) -> Pipeline:
    tokens = RegexTokenizer(inputCol="ua_text", outputCol="ua_tokens", pattern=r"[^a-z]+", minTokenLength=2)
    hashed = HashingTF(inputCol="ua_tokens", outputCol="ua_hash", numFeatures=features)
    assemble = VectorAssembler(inputCols=NUMERIC_FEATURES + ["ua_hash"], outputCol="features",
                               handleInvalid="keep")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=20, regParam=0.01)
    return Pipeline(stages=[tokens, hashed, assemble, lr])


def train_bot_model(labelled_features: DataFrame):
    return bot_pipeline().fit(labelled_features.filter(F.col("label").isNotNull()))


def bot_scores(requests: DataFrame, rules: list[Rule]) -> DataFrame:
    """Bot-likeness (0..1) of each request the signatures call User or leave unlabelled."""
    data = bot_labels(request_features(requests), rules)
    model = train_bot_model(data)
    candidates = data.filter(F.col("label").isNull() | (F.col("label") == F.lit(0.0)))
    scored = model.transform(candidates)
    return scored.select(
        F.col("geoip.ip").alias("ip"), "user_agent", "request", "timestamp",
        F.when(F.col("label").isNull(), F.lit("unlabelled")).otherwise(F.lit("User")).alias("rule_label"),
        vector_to_array("probability")[1].alias("bot_score"))


def client_behavior(events: DataFrame) -> DataFrame:
    """Behaviour per client address over parsed documents."""
    t = event_time("timestamp")
    docs = events.filter(F.col("clientip").isNotNull())
    return (docs.groupBy("clientip")
            .agg(F.count(F.lit(1)).alias("hits"),
                 F.count_if(F.col("response").startswith("4") | F.col("response").startswith("5")).alias("_errors"),
                 F.count_distinct("request").alias("_paths"),
                 F.count_distinct(truncated(t, 3600)).alias("hours_active"))
            .select("clientip", "hits", "hours_active",
                    (F.col("_errors") / F.col("hits")).alias("error_share"),
                    (F.col("_paths") / F.col("hits")).alias("path_variety"),
                    (F.col("hits") / F.greatest(F.col("hours_active"), F.lit(1))).alias("rate")))


BEHAVIOR_FEATURES = ["rate", "error_share", "path_variety", "hours_active"]


def client_behavior_clusters(events: DataFrame, k: int = 6, seed: int = 7) -> DataFrame:
    """k-means cluster of each client over log-scaled, standardised behaviour features."""
    behaviour = client_behavior(events)
    scaled_inputs = behaviour.select(
        "*", F.log1p("rate").alias("_rate"), F.log1p("hours_active").alias("_hours"))
    assemble = VectorAssembler(inputCols=["_rate", "error_share", "path_variety", "_hours"],
                               outputCol="_raw", handleInvalid="keep")
    scale = StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True)
    km = KMeans(featuresCol="_features", predictionCol="cluster", k=k, seed=seed)
    model = Pipeline(stages=[assemble, scale, km]).fit(scaled_inputs)
    return model.transform(scaled_inputs).select("clientip", "cluster", "hits", *BEHAVIOR_FEATURES)
