"""Query topic classification with naive Bayes, trained on labelled queries.

Chinese queries have no word boundaries, so the text is tokenized into character unigrams and bigrams. The hosts
clicked for a query are also features, which helps classify queries whose text is uninformative.
"""

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    concat,
    count,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    transform,
    when,
    zeroifnull,
)

from clickwake.functions.urls import extract_host
from clickwake.operators.columns import filter_not_null
from clickwake.sources.scratch import materialize

# Features are hashed, so the model has FEATURE_BUCKETS weights per topic regardless of log size.
FEATURE_BUCKETS = 1 << 16
HOST_BUCKETS = 1 << 14


def classify_topics(log: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the predicted ``topic`` and click count for every query in the log or the labels.

    ``held_out`` labels are excluded from training. If there are no training labels, every topic is null.
    """
    query_features = materialize(_build_query_features(log, labels))
    training_labels = filter_not_null(labels, "topic").filter(~col("held_out"))
    label_counts = materialize(
        training_labels.groupBy("query_word", "topic").agg(count("*").alias("votes"))
    )
    if label_counts.isEmpty():
        return query_features.select(
            "query_word", lit(None).cast("string").alias("topic"), "cnt"
        )

    label_indexer = StringIndexer(
        inputCol="topic", outputCol="label", stringOrderType="alphabetAsc"
    ).fit(label_counts)
    stages = [
        HashingTF(
            inputCol="tokens",
            outputCol="features",
            numFeatures=FEATURE_BUCKETS,
            binary=True,
        ),
        NaiveBayes(modelType="complement", weightCol="votes"),
        IndexToString(
            inputCol="prediction", outputCol="topic", labels=label_indexer.labels
        ),
    ]
    model = Pipeline(stages=stages).fit(
        label_indexer.transform(label_counts)
        .drop("topic")
        .join(query_features, "query_word")
    )
    return model.transform(query_features).select("query_word", "topic", "cnt")


def compute_holdout_accuracy(predictions: DataFrame, labels: DataFrame) -> DataFrame:
    """Return one row with the number of held-out ``labels`` and the prediction ``accuracy`` on them."""
    holdout_labels = filter_not_null(labels, "topic").filter("held_out")
    label_counts = holdout_labels.groupBy(
        "query_word", col("topic").alias("judged_topic")
    ).agg(count("*").alias("votes"))
    num_correct = when(col("topic") == col("judged_topic"), col("votes")).otherwise(0)
    return label_counts.join(predictions, "query_word").agg(
        zeroifnull(F.sum("votes")).alias("labels"),
        (F.sum(num_correct) / F.sum("votes")).alias("accuracy"),
    )


def _build_query_features(log: DataFrame, labels: DataFrame) -> DataFrame:
    host_bucket = when(
        col("url").isNotNull(),
        pmod(F.hash(extract_host(col("url"))), lit(HOST_BUCKETS)),
    )
    clicks = filter_not_null(log, "query_word").select(
        "query_word", host_bucket.alias("host"), lit(1).alias("click")
    )
    queries = (
        clicks.unionByName(labels.select("query_word"), allowMissingColumns=True)
        .groupBy("query_word")
        .agg(count("click").alias("cnt"), collect_set("host").alias("hosts"))
    )
    host_tokens = transform("hosts", lambda bucket: concat(lit("host "), bucket))
    tokens = concat(_tokenize_query(col("query_word")), host_tokens)
    return queries.select("query_word", "cnt", tokens.alias("tokens"))


def _tokenize_query(query: Column) -> Column:
    """Extract all alphanumeric character bigrams and Chinese character unigrams."""
    patterns = (r"(?=([\p{L}\p{N}]{2}))", r"(\p{IsHan})")
    return concat(
        *(regexp_extract_all(lower(query), lit(pattern), 1) for pattern in patterns)
    )
