"""Bot detection with a random forest trained on labelled users."""

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    datediff,
    lit,
    spark_partition_id,
    try_divide,
    when,
    zeroifnull,
)

from clickwake.functions.clock import minute_of_day
from clickwake.models.examples import repartition_deterministically
from clickwake.operators.columns import row_count, filter_not_null
from clickwake.operators.ordering import with_running_sum
from clickwake.sources.scratch import materialize

_NIGHT_END_MINUTE = 6 * 60


def build_behaviour_features(log: DataFrame) -> DataFrame:
    """Build per-user features for click count, click rate, result depth and timing. Features are never null."""
    rank = col("result_rank")
    minute = col("minute")
    minute_counts = (
        filter_not_null(log, "u_id")
        .groupBy("u_id", "log_date", minute_of_day(col("visit_time")).alias("minute"))
        .agg(
            row_count(),
            count_if(rank == 1).alias("on_first"),
            count_if(rank > 10).alias("past_first_page"),
            count_if(col("ordinal") == 1).alias("new_searches"),
        )
    )
    total_clicks = F.sum("cnt")
    timed_clicks = when(minute.isNotNull(), col("cnt"))
    features = minute_counts.groupBy("u_id").agg(
        total_clicks.alias("cnt"),
        avg(timed_clicks).alias("clicks_per_active_minute"),
        F.max(timed_clicks).alias("busiest_minute"),
        (F.sum(when(minute < _NIGHT_END_MINUTE, col("cnt"))) / total_clicks).alias(
            "at_night"
        ),
        datediff(F.max("log_date"), F.min("log_date")).alias("days_spanned"),
        *(
            (F.sum(name) / total_clicks).alias(name)
            for name in ("on_first", "past_first_page", "new_searches")
        ),
    )
    return features.fillna(0)


def score_robots(log: DataFrame, labels: DataFrame, seed: int = 1) -> DataFrame:
    """Predict a ``robot_score`` between 0 and 1 for every user. ``held_out`` labels are excluded from training."""
    user_features = materialize(build_behaviour_features(log))
    training_labels = filter_not_null(labels, "is_robot").filter(~col("held_out"))
    examples = materialize(
        user_features.join(
            training_labels.select(
                "u_id", col("is_robot").cast("double").alias("label")
            ),
            "u_id",
        )
    )
    num_examples, robot_share = examples.agg(
        row_count(), zeroifnull(avg("label"))
    ).first()
    if robot_share in (0, 1):
        return user_features.select(
            "u_id", lit(robot_share).alias("robot_score"), "cnt"
        )

    assembler = VectorAssembler(
        inputCols=user_features.drop("u_id").columns, outputCol="features"
    )
    # Regression on 0/1 labels predicts the fraction of robots among similar users.
    regressor = RandomForestRegressor(
        numTrees=40, maxDepth=5, minInstancesPerNode=3, seed=seed
    )
    model = regressor.fit(
        assembler.transform(
            repartition_deterministically(examples, num_examples, "u_id")
        )
    )
    predictions = model.transform(assembler.transform(user_features))
    return predictions.select("u_id", col("prediction").alias("robot_score"), "cnt")


def compute_holdout_auc(scores: DataFrame, labels: DataFrame) -> DataFrame:
    """Return one row with the counts of held-out ``robots`` and ``humans``, and the ROC AUC.

    The AUC is the fraction of robot-human pairs in which the robot scores higher. Ties count as half.
    """
    histogram = (
        scores.join(filter_not_null(labels, "is_robot").filter("held_out"), "u_id")
        .groupBy("robot_score")
        .agg(
            count_if("is_robot").alias("robots"),
            count_if(~col("is_robot")).alias("humans"),
        )
    )
    # Sorting range-partitions the scores into roughly equal partitions, however tightly they are clustered.
    partitioned = materialize(
        histogram.orderBy("robot_score").withColumn("range", spark_partition_id())
    )
    histogram = with_running_sum(
        partitioned, "humans_so_far", col("humans"), [], "range", "robot_score"
    )
    humans_below = col("humans_so_far") - col("humans") / 2
    num_robots = zeroifnull(F.sum("robots"))
    num_humans = zeroifnull(F.sum("humans"))
    return histogram.withColumn("wins", col("robots") * humans_below).agg(
        num_robots.alias("robots"),
        num_humans.alias("humans"),
        try_divide(F.sum("wins"), num_robots.cast("double") * num_humans).alias("auc"),
    )
