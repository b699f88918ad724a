"""Two small predictive models on Spark MLlib, trained and scored distributed.

Tickets are split into training and held-out sets by a hash of seed and
ticket_id, so the split is repeatable, independent of partitioning, and all
wide rows of one ticket fall on the same side. Fitted pipelines are saved so
they can score new tickets later.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketscope.functions.columns import folded


def hash_uniform(seed: int, key: str = "ticket_id") -> Column:
    """A number in [0, 1) fixed by seed and key alone."""
    return F.pmod(F.xxhash64(F.lit(int(seed)), F.col(key)), F.lit(1 << 53)).cast("double") / float(1 << 53)


def _label(c: str) -> Column:
    return F.coalesce(folded(c), F.lit("none"))


def _categorical(cols: list[str]) -> list:
    idx = [f"{c}_idx" for c in cols]
    return [StringIndexer(inputCols=cols, outputCols=idx, handleInvalid="keep"),
            OneHotEncoder(inputCols=idx, outputCols=[f"{c}_vec" for c in cols])]


def csat_features(facts: DataFrame) -> DataFrame:
    """Rating examples (1-5) with handling features; comments and the rating itself unused."""
    minutes = F.greatest(F.coalesce(F.col("resolution_time_min"), F.lit(0.0)), F.lit(0.0))
    return (facts.where(F.col("csat_rating").between(1, 5))
            .select("ticket_id", F.col("csat_rating").alias("actual"),
                    F.col("csat_rating").cast("double").alias("label"),
                    F.log1p(minutes).alias("log_minutes"),
                    F.col("sla_met").cast("double").alias("sla"),
                    F.col("closed_at").isNull().cast("double").alias("open"),
                    _label("channel").alias("channel"), _label("priority").alias("priority")))


def fit_csat_model(train: DataFrame) -> PipelineModel:
    stages = _categorical(["channel", "priority"]) + [
        VectorAssembler(inputCols=["log_minutes", "sla", "open", "channel_vec", "priority_vec"],
                        outputCol="features"),
        LinearRegression(maxIter=50, regParam=0.0)]
    return Pipeline(stages=stages).fit(train)


def csat_rating_model(facts: DataFrame, model_path: str, seed: int = 42, train_share: float = 0.8) -> DataFrame:
    """Train on about 80% of tickets, save the model, predict held-out ratings (1 to 5)."""
    ex = csat_features(facts).withColumn("_u", hash_uniform(seed))
    model = fit_csat_model(ex.where(F.col("_u") < train_share))
    model.write().overwrite().save(model_path)
    scored = PipelineModel.load(model_path).transform(ex.where(F.col("_u") >= train_share))
    return scored.select("ticket_id", "actual",
                         F.least(F.greatest(F.col("prediction"), F.lit(1.0)), F.lit(5.0)).alias("predicted"))


def breach_features(resolved_with_agents: DataFrame) -> DataFrame:
    """Tickets with features known when they open and the label breach = 1 - sla_met."""
    t = resolved_with_agents
    return t.select(
        "ticket_id", (1 - F.col("sla_met")).cast("int").alias("breach"),
        (1 - F.col("sla_met")).cast("double").alias("label"),
        _label("channel").alias("channel"), _label("priority").alias("priority"),
        F.coalesce(F.col("agent_id"), F.lit("none")).alias("agent"),
        _label("team").alias("team"),
        F.hour("created_at").cast("double").alias("hour"),
        F.weekday("created_at").cast("double").alias("weekday"),
        F.month("created_at").cast("double").alias("month"))


def fit_breach_model(train: DataFrame) -> PipelineModel:
    stages = _categorical(["channel", "priority", "agent", "team"]) + [
        VectorAssembler(inputCols=["channel_vec", "priority_vec", "agent_vec", "team_vec",
                                   "hour", "weekday", "month"], outputCol="features"),
        LogisticRegression(maxIter=50)]
    return Pipeline(stages=stages).fit(train)


def sla_breach_model(resolved_with_agents: DataFrame, model_path: str, seed: int = 42,
                     train_share: float = 0.8) -> DataFrame:
    """Train on about 80% of tickets, save the model, give held-out breach probabilities."""
    ex = breach_features(resolved_with_agents).withColumn("_u", hash_uniform(seed))
    model = fit_breach_model(ex.where(F.col("_u") < train_share))
    model.write().overwrite().save(model_path)
    scored = PipelineModel.load(model_path).transform(ex.where(F.col("_u") >= train_share))
    p = F.get(vector_to_array(F.col("probability")), 1)
    return scored.select("ticket_id", "breach", p.alias("probability"))
