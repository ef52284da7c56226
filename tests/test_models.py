"""Models beat their baselines on held-out data, avoid data leakage, and handle edge cases."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date
from statistics import fmean, median

import pytest
from pyspark.ml.classification import LogisticRegressionModel
from starloom.plans.gym import models as gym_models
from starloom.sources.store import TableStore
from tests.support.awkward import generate_edge_case_tables, write_tables
from tests.support.compare import assert_same_rows, run_sql, read_table_rows, tuples_of

LIKES_SQL = """
SELECT src, dst, count(*) OVER (PARTITION BY src) >= 5 AND first = max(first) OVER (PARTITION BY src) AS hidden
FROM (SELECT src, dst, min(edge_id) AS first FROM social_edges WHERE edge_type = 'LIKED' GROUP BY ALL)
WHERE src IN (SELECT node_id FROM social_nodes WHERE node_label = 'User')
  AND dst IN (SELECT node_id FROM social_nodes WHERE node_label = 'Photo')"""


def ordered_pair_share(scored):
    negatives = sorted(score for label, score in scored if not label)
    return fmean(
        (bisect_left(negatives, score) + bisect_right(negatives, score)) / 2
        for label, score in scored
        if label
    ) / len(negatives)


def split_likes(tables):
    holdout, train = {}, defaultdict(set)
    for like in run_sql(tables, LIKES_SQL).to_pylist():
        if like["hidden"]:
            holdout[like["src"]] = like["dst"]
        else:
            train[like["src"]].add(like["dst"])
    return holdout, train


def test_durations_are_predicted_for_all_holdout_visits(spark, tables):
    predictions_df = gym_models.visit_duration_model(spark, tables)
    holdout = run_sql(
        tables, "FROM visit_facts WHERE visit_date_key >= '2024-11-01'"
    ).to_pylist()
    assert_same_rows(predictions_df.drop("predicted_minutes"), holdout)
    assert all(
        0 <= minutes < math.inf
        for (minutes,) in tuples_of(predictions_df, "predicted_minutes")
    )


def test_duration_model_beats_median_baseline(spark, tables_named, tmp_path):
    tables = tables_named("sf0.01")
    rows = tuples_of(
        gym_models.visit_duration_model(spark, tables, str(tmp_path)),
        "visit_duration",
        "predicted_minutes",
    )
    median_duration = median(
        fact["visit_duration"]
        for fact in read_table_rows(tables, "visit_facts")
        if fact["visit_date_key"] < date(2024, 11, 1)
    )
    mae = fmean(abs(actual - predicted) for actual, predicted in rows)
    baseline_mae = fmean(abs(actual - median_duration) for actual, _ in rows)
    assert mae <= 0.7 * baseline_mae
    metrics = TableStore(spark, str(tmp_path)).get("duration_accuracy")
    assert metrics == pytest.approx(
        {"rows": len(rows), "mean_error": mae, "baseline_mean_error": baseline_mae}
    )


def test_churn_is_scored_for_all_active_members(spark, tables):
    scored_df = gym_models.member_churn_model(spark, tables)
    sql = """SELECT member_id, NOT bool_or(visit_date_key BETWEEN '2024-11-01' AND '2024-12-31') AS churned
             FROM visit_facts GROUP BY ALL HAVING bool_or(visit_date_key BETWEEN '2024-09-01' AND '2024-10-31')"""
    assert_same_rows(scored_df.drop("churn_score"), run_sql(tables, sql).to_pylist())
    assert all(0 <= score <= 1 for (score,) in tuples_of(scored_df, "churn_score"))


def test_churn_model_meets_auc_threshold(spark, tables_named, tmp_path):
    scored = tuples_of(
        gym_models.member_churn_model(spark, tables_named("sf0.01"), str(tmp_path)),
        "churned",
        "churn_score",
    )
    store = TableStore(spark, str(tmp_path))
    assert ordered_pair_share(scored) >= 0.78
    assert store.get("churn_accuracy")["ordered_pair_share"] == pytest.approx(
        ordered_pair_share(scored)
    )
    assert LogisticRegressionModel.load(store.get("churn_model")).numFeatures == len(
        gym_models.CHURN_FEATURES
    )


def test_members_with_identical_features_share_a_segment(spark, tables):
    segments_df = gym_models.member_segments(spark, tables)
    share_exprs = ", ".join(
        f"avg((day_part = '{part}')::INT) AS {part.lower()}_share"
        for part in ("Morning", "Day", "Evening")
    )
    sql = f"""SELECT member_id, {share_exprs}, avg((isodow(visit_date_key) > 5)::INT) AS weekend_share
              FROM visit_facts GROUP BY ALL"""
    assert_same_rows(segments_df.drop("segment"), run_sql(tables, sql).to_pylist())
    distinct_rows = set(tuples_of(segments_df.drop("member_id")))
    assert len(distinct_rows) == len({row[:-1] for row in distinct_rows})
    assert all(row[-1] in range(6) for row in distinct_rows)


@pytest.mark.parametrize("name", ["sf0.001", "sf0.01"])
def test_segments_explain_most_of_the_variance(spark, tables_named, name):
    features = (
        gym_models.member_segments(spark, tables_named(name))
        .drop("member_id")
        .toPandas()
        .set_index("segment")
    )
    within_cluster_sse = (
        ((features - features.groupby("segment").transform("mean")) ** 2)
        .to_numpy()
        .sum()
    )
    assert (
        within_cluster_sse <= 0.2 * ((features - features.mean()) ** 2).to_numpy().sum()
    )


def test_every_gym_gets_a_forecast(spark, tables):
    forecasts_df = gym_models.gym_demand_forecast(spark, tables)
    sql = """SELECT gym_id, DATE '2024-12-04' + range::INT AS forecast_date,
                    (SELECT count(*) FROM visit_facts f WHERE f.gym_id = g.gym_id AND visit_date_key = forecast_date)
                        AS actual_visits
             FROM gyms g, range(28)"""
    assert_same_rows(
        forecasts_df.drop("predicted_visits"), run_sql(tables, sql).to_pylist()
    )
    assert all(
        0 <= visits < math.inf
        for (visits,) in tuples_of(forecasts_df, "predicted_visits")
    )


def test_forecast_beats_recent_mean_baseline(spark, tables_named, tmp_path):
    tables = tables_named("sf0.1")
    sql = "SELECT gym_id FROM visit_facts WHERE visit_date_key BETWEEN '2024-11-06' AND '2024-12-03'"
    recent_visits = Counter(run_sql(tables, sql)["gym_id"].to_pylist())
    rows = tuples_of(gym_models.gym_demand_forecast(spark, tables, str(tmp_path)))
    baseline_error = sum(
        abs(actual - recent_visits[gym_id] / 28) for gym_id, _, actual, _ in rows
    )
    error = sum(abs(actual - predicted) for *_, actual, predicted in rows)
    assert error <= 0.7 * baseline_error
    metrics = TableStore(spark, str(tmp_path)).get("forecast_accuracy")
    assert metrics == pytest.approx(
        {
            "rows": len(rows),
            "total_error": error,
            "baseline_total_error": baseline_error,
        }
    )


def test_january_visit_increases_forecast_for_its_weekday(spark, tmp_path):
    november_facts = [
        (day, 1, 1, date(2024, 11, day), 30, "Day") for day in range(1, 31)
    ]
    forecasts = []
    for facts in (
        november_facts,
        [*november_facts, (99, 1, 1, date(2024, 1, 3), 30, "Day")],
    ):
        tables = write_tables(
            tmp_path / str(len(facts)), gyms=[(1, "G", False)], visit_facts=facts
        )
        forecasts.append(
            tuples_of(gym_models.gym_demand_forecast(spark, tables))[0][-1]
        )
    assert forecasts[1] > 1.01 * forecasts[0]


def test_churn_examples_cover_every_period(spark):
    visits = [(1, date(2022, 5, 1)), (1, date(2024, 10, 21)), (1, date(2024, 10, 22))]
    facts_df = spark.createDataFrame(visits, "member_id bigint, visit_date_key date")
    examples = tuples_of(
        gym_models.build_churn_examples(facts_df, date(2024, 10, 31), 10),
        "cutoff",
        "churned",
    )
    assert examples == [
        (date(2022, 5, 5), True),
        (date(2024, 10, 21), False),
        (date(2024, 10, 31), True),
    ]


@pytest.mark.parametrize(
    "job, last_day, estimate",
    [
        (gym_models.member_churn_model, date(2024, 10, 31), "churn_score"),
        (gym_models.gym_demand_forecast, date(2024, 12, 3), "predicted_visits"),
    ],
)
def test_facts_after_cutoff_do_not_leak_into_predictions(
    spark, tables_named, tmp_path, job, last_day, estimate
):
    rows = generate_edge_case_tables(0)
    rows["visit_facts"] = [fact for fact in rows["visit_facts"] if fact[3] <= last_day]
    with_holdout, without_holdout = (
        [value for (value,) in tuples_of(job(spark, tables), estimate)]
        for tables in (tables_named("awkward"), write_tables(tmp_path, **rows))
    )
    assert with_holdout and with_holdout == pytest.approx(without_holdout)


def test_holdout_durations_do_not_leak_into_predictions(spark, tables_named, tmp_path):
    rows = generate_edge_case_tables(0)
    rows["visit_facts"] = [
        (*fact[:4], 999, fact[5]) if fact[3] >= date(2024, 11, 1) else fact
        for fact in rows["visit_facts"]
    ]
    original, altered = (
        tuples_of(
            gym_models.visit_duration_model(spark, tables),
            "visit_id",
            "predicted_minutes",
        )
        for tables in (tables_named("awkward"), write_tables(tmp_path, **rows))
    )
    assert original and original == altered
