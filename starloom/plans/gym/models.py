"""Models trained on the visit facts. Predictive models are evaluated on a time-based holdout set."""

from __future__ import annotations

import math
from datetime import date, timedelta
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count_if,
    date_add,
    datediff,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    log1p,
    rint,
    sequence,
    sqrt,
    when,
)

from starloom.operators.joins import skew_join
from starloom.operators.layout import materialize_if_large
from starloom.operators.learning import fit_classifier, ordered_pair_share, probability
from starloom.plans.gym.rules import DAY_PARTS
from starloom.session import run_in_parallel
from starloom.sources.scratch import materialize, materialize_with_metrics
from starloom.sources.store import TableStore
from starloom.sources.tables import read_table, read_tables

# Additive effects on visit duration, fitted in this order, mapped to their grouping columns.
DURATION_EFFECTS = {
    "member_effect": ["member_id"],
    "time_effect": ["day_part", "weekday"],
    "gym_effect": ["gym_id"],
}
CHURN_FEATURES = ("days_absent", "recent_days", "visit_rate", "missed_visits", "tenure")
SEGMENT_SEEDS = (1, 2, 3)
# Exponential decay half-lives, in weeks, for estimating a gym's level and its weekly seasonality.
LEVEL_HALF_LIFE, PATTERN_HALF_LIFE = 2, 26
# The baseline forecast is the mean over this many trailing days.
BASELINE_DAYS = 28
# Prior strength: at this many visits, a gym's own weekly seasonality has the same weight as the chain's.
PATTERN_PRIOR_VISITS = 2000


def visit_duration_model(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    test_from: date = date(2024, 11, 1),
) -> DataFrame:
    """Predict the duration of visits on or after ``test_from``, for use in imputing missing check-outs.

    The prediction is the training median plus additive member, time and gym effects. Each effect is
    the median residual after the preceding effects, shrunk towards 0 for small groups. Residuals are
    rounded to whole minutes, so each group's aggregation state is a small histogram.
    """
    facts = read_table(spark, input_dir, "visit_facts").withColumn(
        "weekday", F.weekday("visit_date_key")
    )
    is_train = col("visit_date_key") < test_from
    median = facts.filter(is_train).agg(F.median("visit_duration")).first()[0] or 0.0
    estimates = facts.withColumn("estimate", lit(median))
    store = TableStore(spark, output_dir)
    with store.transaction() as transaction:
        transaction.set("median_minutes", median)
        for effect, keys in DURATION_EFFECTS.items():
            shrunk_median = (
                F.median(rint(col("visit_duration") - col("estimate")))
                * F.count("*")
                / (F.count("*") + 1)
            )
            transaction.replace(
                effect,
                estimates.filter(is_train)
                .groupBy(keys)
                .agg(shrunk_median.alias(effect)),
            )
            estimates = skew_join(estimates, transaction.read(effect), keys, "left")
            estimates = estimates.withColumn(
                "estimate", col("estimate") + coalesce(effect, lit(0.0))
            )
        prediction = greatest("estimate", lit(0.0)).alias("predicted_minutes")
        metrics = transaction.replace(
            "predictions",
            estimates.filter(~is_train).select(
                "visit_id", "visit_duration", prediction
            ),
            mean_error=avg(F.abs(col("visit_duration") - col("predicted_minutes"))),
            baseline_mean_error=avg(F.abs(col("visit_duration") - median)),
        )
        transaction.report("duration_accuracy", **metrics)
    return store.read("predictions")


def build_churn_examples(facts: DataFrame, as_of: date, period_days: int) -> DataFrame:
    """Build one labelled example per member and active period, with features as of the period end (``cutoff``).

    ``churned`` means no visit in the next period. Periods run back from ``as_of`` to the earliest fact.
    """
    visit_days = materialize_if_large(
        facts.select("member_id", "visit_date_key").distinct()
    )
    age_days = datediff(lit(as_of), "visit_date_key")
    cutoff = date_add("visit_date_key", age_days % period_days).alias("cutoff")
    days_before_cutoff = datediff("cutoff", "visit_date_key")
    history = (
        visit_days.join(
            visit_days.filter(age_days >= 0).select("member_id", cutoff).distinct(),
            "member_id",
        )
        .groupBy("member_id", "cutoff")
        .agg(
            F.min(when(days_before_cutoff >= 0, days_before_cutoff)).alias("absent"),
            F.max(days_before_cutoff).alias("known"),
            count_if(days_before_cutoff >= 0).alias("days"),
            count_if(days_before_cutoff.between(0, period_days - 1)).alias("recent"),
            (count_if(days_before_cutoff.between(-period_days, -1)) == 0).alias(
                "churned"
            ),
        )
    )
    visit_rate = col("days") / (col("known") - col("absent") + 14)
    return history.filter(col("recent") > 0).select(
        "member_id",
        "cutoff",
        "churned",
        sqrt("absent").alias("days_absent"),
        log("recent").alias("recent_days"),
        log(visit_rate).alias("visit_rate"),
        log1p(visit_rate * col("absent")).alias("missed_visits"),
        log1p(least("known", lit(2 * period_days))).alias("tenure"),
    )


def member_churn_model(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: date = date(2024, 10, 31),
    period_days: int = 61,
) -> DataFrame:
    """Predict the next-period churn probability of members active in the period ending on ``as_of``.

    The model is trained on all earlier periods, whose labels are fully observed by ``as_of``.
    """
    examples = materialize(
        build_churn_examples(
            read_table(spark, input_dir, "visit_facts"), as_of, period_days
        )
    )
    model = fit_classifier(
        examples.filter(col("cutoff") < as_of), CHURN_FEATURES, "churned"
    )
    score = probability(model, CHURN_FEATURES).alias("churn_score")
    scored = examples.filter(col("cutoff") == as_of).select(
        "member_id", "churned", score
    )
    with TableStore(spark, output_dir).transaction() as transaction:
        transaction.save_model("churn_model", model)
        transaction.report(
            "churn_accuracy",
            ordered_pair_share=ordered_pair_share(scored, "churn_score", "churned"),
        )
    return scored


def member_segments(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    segments: int = 6,
) -> DataFrame:
    """Cluster members by visit time using the best of several k-means fits; write each cluster's centroid and size."""
    feature_conditions = {
        f"{part.lower()}_share": col("day_part") == part for part in DAY_PARTS
    }
    feature_conditions["weekend_share"] = F.weekday("visit_date_key") >= 5
    member_features, metrics = materialize_with_metrics(
        read_table(spark, input_dir, "visit_facts")
        .groupBy("member_id")
        .agg(
            *[
                (count_if(condition) / F.count("*")).alias(name)
                for name, condition in feature_conditions.items()
            ]
        )
    )
    segmented = member_features.withColumn("segment", lit(0))
    if metrics["rows"] > 1:
        vectors = member_features.withColumn(
            "features", array_to_vector(array(*feature_conditions))
        )
        estimators = [
            KMeans(k=segments, seed=seed, tol=1e-3, predictionCol="segment")
            for seed in SEGMENT_SEEDS
        ]
        models = run_in_parallel(
            spark, *[partial(estimator.fit, vectors) for estimator in estimators]
        )
        segmented = (
            min(models, key=lambda model: model.summary.trainingCost)
            .transform(vectors)
            .drop("features")
        )
    centroids = segmented.groupBy("segment").agg(
        F.count("*").alias("members"), *[avg(c).alias(c) for c in feature_conditions]
    )
    with TableStore(spark, output_dir).transaction() as transaction:
        transaction.replace("segment_centres", centroids)
    return segmented


def gym_demand_forecast(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: date = date(2024, 12, 3),
    horizon_days: int = 28,
) -> DataFrame:
    """Forecast each gym's daily visits after ``as_of`` and return them alongside the actual counts.

    A forecast is the gym's daily level times a weekday factor, which blends the gym's own weekly
    seasonality with a chain-wide prior. Both are fitted on all facts through ``as_of``, with weights
    that decay exponentially by age in whole weeks.
    """
    facts, gyms = read_tables(spark, input_dir, "visit_facts", "gyms")
    day = col("visit_date_key")
    last_day = as_of + timedelta(days=horizon_days)
    daily = materialize(facts.filter(day <= last_day).groupBy("gym_id", day).count())
    age_days = datediff(lit(as_of), day)

    def sum_weighted_visits(condition: Column, half_life: float = math.inf) -> Column:
        return coalesce(
            F.sum(
                when(condition, col("count") * 0.5 ** (floor(age_days / 7) / half_life))
            ),
            lit(0),
        )

    history = daily.filter(age_days >= 0)
    weekday_visits = array(
        *[
            sum_weighted_visits(F.weekday(day) == weekday, PATTERN_HALF_LIFE)
            for weekday in range(7)
        ]
    )
    chain_counts = [count + 1 for count in history.agg(weekday_visits).first()[0]]
    weighted_days = 7 / (1 - 0.5 ** (1 / LEVEL_HALF_LIFE))
    gym_params = (
        gyms.join(history, "gym_id", "left")
        .groupBy("gym_id")
        .agg(
            (sum_weighted_visits(age_days >= 0, LEVEL_HALF_LIFE) / weighted_days).alias(
                "level"
            ),
            weekday_visits.alias("by_weekday"),
            sum_weighted_visits(age_days >= 0, PATTERN_HALF_LIFE).alias("visits"),
            (sum_weighted_visits(age_days < BASELINE_DAYS) / BASELINE_DAYS).alias(
                "baseline_visits"
            ),
        )
    )
    prior = lit(
        [PATTERN_PRIOR_VISITS * count / sum(chain_counts) for count in chain_counts]
    )[F.weekday(day)]
    weekday_factor = (
        7
        * (col("by_weekday")[F.weekday(day)] + prior)
        / (col("visits") + PATTERN_PRIOR_VISITS)
    )
    horizon = sequence(lit(as_of + timedelta(days=1)), lit(last_day))
    forecast_days = gym_params.withColumn("visit_date_key", explode(horizon))
    forecasts = forecast_days.join(daily, ["gym_id", "visit_date_key"], "left").select(
        "gym_id",
        day.alias("forecast_date"),
        coalesce("count", lit(0)).alias("actual_visits"),
        (col("level") * weekday_factor).alias("predicted_visits"),
        "baseline_visits",
    )
    store = TableStore(spark, output_dir)
    with store.transaction() as transaction:
        metrics = transaction.replace(
            "forecasts",
            forecasts,
            total_error=F.sum(F.abs(col("actual_visits") - col("predicted_visits"))),
            baseline_total_error=F.sum(
                F.abs(col("actual_visits") - col("baseline_visits"))
            ),
        )
        transaction.report("forecast_accuracy", **metrics)
    return store.read("forecasts").drop("baseline_visits")
