"""Jobs that train a model, score the full dataset and report metrics on the holdout labels."""

import json
import logging

from pyspark.sql import DataFrame

from clickwake.models import robots, topics
from clickwake.sources import files

logger = logging.getLogger(__name__)


def classify_query_topics(log: DataFrame, labels: DataFrame, output: str) -> DataFrame:
    """Give every query a topic in the new folder ``output``, with the held-out accuracy in ``quality.json``."""
    predictions = _save(topics.classify_topics(log, labels), output)
    _write_quality_metrics(topics.compute_holdout_accuracy(predictions, labels), output)
    return predictions


def detect_robot_users(log: DataFrame, labels: DataFrame, output: str) -> DataFrame:
    """Score every user in the new folder ``output``, with the held-out AUC in ``quality.json``."""
    scores = _save(robots.score_robots(log, labels), output)
    _write_quality_metrics(robots.compute_holdout_auc(scores, labels), output)
    return scores


def _save(predictions: DataFrame, output: str) -> DataFrame:
    predictions.write.parquet(f"{output}/predictions")
    return predictions.sparkSession.read.schema(predictions.schema).parquet(
        f"{output}/predictions"
    )


def _write_quality_metrics(metrics: DataFrame, output: str) -> None:
    metrics_json = json.dumps(metrics.first().asDict())
    files.write_text(
        metrics.sparkSession, f"{output}/quality.json", metrics_json + "\n"
    )
    logger.info("held-out quality of %s: %s", output, metrics_json)
