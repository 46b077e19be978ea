import json
import math
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col

from clickwake.models.forecast import backtest_hourly_traffic
from clickwake.models.position_bias import (
    compute_debiased_relevance,
    estimate_examination_exponent,
    rank_decay,
)
from clickwake.models.robots import score_robots
from clickwake.models.segments import segment_users
from clickwake.models.topics import classify_topics
from clickwake.plans import models
from clickwake.plans.sql_parts import VALID_TIME_SQL
from clickwake.sources.tables import read_clicks, read_table
from tests.duck import fetch
from tests.samples import DAY, click_log, rows_of, table


@pytest.mark.parametrize("scale, required", [("sf0.01", 0.7), ("sf0.1", 0.8)])
def test_topic_accuracy_on_held_out_labels(spark, data_dirs, tmp_path, scale, required):
    predictions_df = models.classify_query_topics(
        spark, data_dirs[scale], str(tmp_path)
    )
    predicted_topics = dict(rows_of(predictions_df, "query_word", "topic"))
    labels = fetch(
        data_dirs[scale],
        "SELECT query_word, topic FROM query_labels WHERE held_out AND topic NOTNULL",
    )
    accuracy = sum(predicted_topics[query] == topic for query, topic in labels) / len(
        labels
    )
    assert accuracy >= required
    assert json.loads((tmp_path / "quality.json").read_text()) == {
        "labels": len(labels),
        "accuracy": accuracy,
    }


def test_topic_classifier_uses_text_and_clicks_without_label_leakage(spark):
    clicks_df = click_log(
        spark,
        [
            {"query_word": "[北方天气]", "url": "sky.example/a"},
            {"query_word": "", "url": "sky.example/b"},
            {"query_word": "[便宜车票]", "url": None},
            {"query_word": None},
        ],
    )
    labels = [
        ("[北方天气]", "weather", False),
        ("[南方车票]", "travel", False),
        ("[海边天气]", "secret", True),
    ]
    labels_df = table(
        spark,
        "query_labels",
        [(label_id, *label) for label_id, label in enumerate(labels)],
    )
    assert rows_of(classify_topics(clicks_df, labels_df)) == [
        ("", "weather", 1),
        ("[便宜车票]", "travel", 1),
        ("[北方天气]", "weather", 1),
        ("[南方车票]", "travel", 0),
        ("[海边天气]", "weather", 0),
    ]
    assert {
        row.topic
        for row in classify_topics(clicks_df, labels_df.where("label_id > 0")).collect()
    } == {"travel"}
    assert {
        row.topic
        for row in classify_topics(clicks_df, labels_df.where("held_out")).collect()
    } == {None}


def test_topic_classifier_supports_hundreds_of_classes(spark, monkeypatch):
    monkeypatch.setattr("clickwake.models.topics.FEATURE_BUCKETS", 1 << 10)
    labels_df = table(
        spark,
        "query_labels",
        [(i, chr(ord("一") + i), f"topic {i}", False) for i in range(600)],
    )
    assert (
        classify_topics(click_log(spark, []), labels_df)
        .where("topic IS NOT NULL")
        .count()
        == 600
    )


def test_robot_score_auc_on_held_out_labels(spark, data_dirs, tmp_path):
    scores = dict(
        rows_of(
            models.detect_robot_users(spark, data_dirs["sf0.1"], str(tmp_path)),
            "u_id",
            "robot_score",
        )
    )
    labels = fetch(
        data_dirs["sf0.1"], "SELECT u_id, is_robot FROM user_labels WHERE held_out"
    )
    robot_scores, human_scores = (
        np.array(
            [
                scores[user]
                for user, is_robot in labels
                if is_robot is target_label and user in scores
            ]
        )
        for target_label in (True, False)
    )
    auc = np.mean(np.sign(robot_scores[:, None] - human_scores) + 1) / 2
    assert auc >= 0.9 and 0 <= min(scores.values()) <= max(scores.values()) <= 1
    assert json.loads((tmp_path / "quality.json").read_text())["auc"] == pytest.approx(
        auc, abs=1e-12
    )


def test_robot_scores_ignore_held_out_labels_and_row_order(spark, data_dirs):
    log = read_clicks(spark, data_dirs["sf0.01"])
    labels = read_table(spark, data_dirs["sf0.01"], "user_labels")
    flipped_df = labels.withColumn("is_robot", col("is_robot") != col("held_out"))
    assert rows_of(score_robots(log, labels)) == rows_of(
        score_robots(log.repartition(7), flipped_df.repartition(3))
    )


def test_segments_are_compact_and_match_nearest_centroid(spark, data_dirs):
    users_pdf = models.segment_users(spark, data_dirs["sf0.01"]).toPandas()
    features = np.column_stack(
        [np.log(users_pdf.cnt), users_pdf.active_days, users_pdf.top1_share]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [features[users_pdf.segment == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    squared_errors = squared_distances[np.arange(len(features)), users_pdf.segment]
    assert np.mean(squared_errors == squared_distances.min(axis=1)) >= 0.95
    assert squared_errors.sum() <= 0.4 * (features**2).sum()
    assert (
        users_pdf.groupby(["cnt", "active_days", "top1_share"]).segment.nunique().max()
        == 1
    )


def test_segment_count_is_limited_by_distinct_feature_vectors(spark):
    clicks = [{"u_id": user} for user in "abc"]
    assert rows_of(segment_users(click_log(spark, clicks)), "segment") == [(0,)] * 3
    assert rows_of(
        segment_users(click_log(spark, [*clicks, {"u_id": "c"}])), "segment"
    ) == [(0,), (0,), (1,)]


@pytest.mark.parametrize("scale, required", [("sf0.01", 0.9), ("sf0.1", 0.6)])
def test_forecast_outperforms_mean_baseline(spark, data_dirs, scale, required):
    hourly_pdf = models.forecast_hourly_traffic(spark, data_dirs[scale]).toPandas()
    ((baseline,),) = fetch(
        data_dirs[scale],
        f"""SELECT count(*) / count(DISTINCT log_date) / 24 FROM click_log
        WHERE {VALID_TIME_SQL} AND log_date < '{hourly_pdf.log_date.min()}'""",
    )
    assert len(hourly_pdf) == 72
    assert (
        abs(hourly_pdf.actual - hourly_pdf.forecast).sum()
        <= required * abs(hourly_pdf.actual - baseline).sum()
    )


def test_forecast_captures_weekend_seasonality_without_data_leakage(spark):
    monday = date(2024, 3, 4)
    clicks_per_day = {0: 4, 1: 4, 5: 1, 6: 1, 13: 50}
    click_dates = [
        monday + timedelta(offset)
        for offset, count in clicks_per_day.items()
        for _ in range(count)
    ]
    clicks_df = click_log(spark, [{"log_date": day} for day in click_dates])
    active_rows = rows_of(
        backtest_hourly_traffic(clicks_df).where("forecast > 0 OR actual > 0")
    )
    assert [(day.day, hour, actual) for day, hour, actual, _ in active_rows] == [
        (15, 10, 0),
        (16, 10, 0),
        (17, 10, 50),
    ]
    assert [forecast for *_, forecast in active_rows] == pytest.approx([4, 1, 1])
    assert (
        rows_of(backtest_hourly_traffic(click_log(spark, [{}])), "forecast")
        == [(0.0,)] * 72
    )


def test_rank_decay_handles_power_law_uniform_and_single_rank_days(spark):
    ranks_per_day = [[1, 1, 1, 1, 2, 2, 4, 0, 1001, None], [1, 2, 3], [5, 5]]
    clicks = [
        {"log_date": DAY + timedelta(offset), "result_rank": rank}
        for offset, ranks in enumerate(ranks_per_day)
        for rank in ranks
    ]
    power_law_fit, uniform_fit, single_rank_fit = (
        fit[1:] for fit in rows_of(rank_decay(click_log(spark, clicks)))
    )
    assert power_law_fit == pytest.approx((3, -1, math.log(4), 1))
    assert (uniform_fit, single_rank_fit) == (
        (3, 0.0, 0.0, None),
        (1, None, None, None),
    )


def test_recovers_relevance_and_position_bias_from_synthetic_clicks(spark):
    # Clicks follow the position-based model: each query shows its six results in two different orders.
    rng, exponent = np.random.default_rng(1), 0.7
    ground_truth, clicks = {}, []
    for query in map(str, range(40)):
        relevance = rng.uniform(0.1, 1, 6)
        ground_truth |= {
            (query, str(url)): value / relevance.mean()
            for url, value in enumerate(relevance)
        }
        for ranking in (rng.permutation(6), rng.permutation(6)):
            for rank, url in enumerate(ranking, 1):
                count = rng.poisson(80 * relevance[url] * rank**-exponent)
                clicks += [
                    {"query_word": query, "url": str(url), "result_rank": rank}
                ] * count
    invalid = [
        {"result_rank": None},
        {"result_rank": 0},
        {"result_rank": 1001},
        {"url": None},
        {"query_word": ""},
    ]
    clicks_df = click_log(spark, clicks + invalid)

    counts = (
        clicks_df.where("query_word RLIKE '^[0-9]'")
        .groupBy("query_word", "url", "result_rank")
        .count()
    )
    assert estimate_examination_exponent(
        counts.withColumnRenamed("count", "cnt")
    ) == pytest.approx(exponent, abs=0.06)
    results_pdf = compute_debiased_relevance(clicks_df).toPandas()
    true_relevance = [
        ground_truth[pair] for pair in zip(results_pdf.query_word, results_pdf.url)
    ]
    assert np.corrcoef(results_pdf.relevance, true_relevance)[0, 1] > 0.9
    assert np.corrcoef(results_pdf.cnt, true_relevance)[0, 1] < 0.85


@pytest.mark.parametrize("exponent", [-1, 5])
def test_estimates_examination_exponent_outside_typical_range(spark, exponent):
    counts = [("q", "u", rank, round(2**20 / rank**exponent)) for rank in (1, 2)]
    counts_df = table(
        spark, "query_word string, url string, result_rank int, cnt bigint", counts
    )
    assert estimate_examination_exponent(counts_df) == exponent
