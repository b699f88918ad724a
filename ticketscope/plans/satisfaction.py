"""What goes with satisfaction: the words of comments, and the time to resolution."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketscope.operators.measures import mean_rating, rows

#: Runs of Unicode letters, combining marks and decimal digits.
WORD = r"[\p{L}\p{M}\p{Nd}]+"


def comment_words_by_rating(surveys: DataFrame, unhappy_up_to: int = 2) -> DataFrame:
    """How much more often each comment word comes with an unhappy rating than without it.

    A word holds at least one letter and counts once per response, whatever its case.
    Responses without a comment or with a rating outside 1-5 are left out, and exact
    double submissions count once. `log_odds` compares the odds of an unhappy rating
    with the word to those without it, half a response being added to each count; it
    is above 0 for words of complaint.
    """
    rated = (surveys.where(F.col("comments").isNotNull() & F.col("csat_rating").between(1, 5)).distinct()
             .select("comments", (F.col("csat_rating") <= unhappy_up_to).cast("long").alias("bad")))
    totals = rated.agg(F.struct(rows().alias("r"), F.sum("bad").alias("u")).alias("all")).scalar()
    runs = F.filter(F.regexp_extract_all("comments", F.lit(WORD), F.lit(0)), lambda w: w.rlike(r"\p{L}"))
    counts = (rated.select("bad", F.explode(F.array_distinct(F.transform(runs, F.lower))).alias("word"))
              .groupBy("word").agg(rows().alias("responses"), F.sum("bad").alias("unhappy")))
    r, u, all_r, all_u = F.col("responses"), F.col("unhappy"), F.col("all.r"), F.col("all.u")
    with_word = (u + 0.5) / (r - u + 0.5)
    without = (all_u - u + 0.5) / (all_r - r - all_u + u + 0.5)
    return counts.withColumn("all", totals).select("word", "responses", "unhappy", F.log(with_word / without).alias("log_odds"))


def csat_by_waiting_time(facts: DataFrame) -> DataFrame:
    """Mean CSAT per started minute of resolution time, with the best curve that never rises.

    `fitted_csat` is the least-squares fit to all ratings among the curves that never rise
    with waiting (isotonic regression). It is fitted to one weighted row per minute, so its
    size depends on the longest wait and not on the number of tickets.
    """
    per_minute = (facts.where(F.col("csat_rating").between(1, 5) & (F.col("resolution_time_min") >= 0))
                  .groupBy(F.ceil("resolution_time_min").alias("minutes"))
                  .agg(rows().alias("responses"), mean_rating().alias("avg_csat"),
                       F.avg("csat_rating").alias("mean"), rows().cast("double").alias("weight"))
                  .checkpoint())
    if per_minute.isEmpty():
        return per_minute.select("minutes", "responses", "avg_csat", F.col("mean").alias("fitted_csat"))
    examples = VectorAssembler(inputCols=["minutes"], outputCol="features").transform(per_minute)
    curve = IsotonicRegression(isotonic=False, labelCol="mean", weightCol="weight", predictionCol="fitted_csat").fit(examples)
    return curve.transform(examples).select("minutes", "responses", "avg_csat", "fitted_csat").orderBy("minutes")
