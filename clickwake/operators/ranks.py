"""Click distributions by search result rank."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, shiftright

from clickwake.operators.columns import row_count, filter_not_null
from clickwake.operators.ordering import with_running_sum
from clickwake.operators.skew import with_share
from clickwake.sources.scratch import materialize

# Larger ranks denote sponsored results and are not a continuation of the organic ranking.
MAX_ORGANIC_RANK = 1000


def filter_organic_clicks(log: DataFrame) -> DataFrame:
    """Keep clicks on organic results with a valid rank."""
    return log.filter(col("result_rank").between(1, MAX_ORGANIC_RANK))


def count_by_rank(log: DataFrame) -> DataFrame:
    """Count clicks per rank, with each rank's share and cumulative share."""
    counts = filter_not_null(log, "result_rank").groupBy("result_rank").agg(row_count())
    # Ranks can be any 32-bit value; chunking by the upper 16 bits caps both window levels at 65,536 rows.
    chunked = counts.withColumn("chunk", shiftright("result_rank", 16))
    running_totals = with_running_sum(
        chunked, "so_far", col("cnt"), [], "chunk", "result_rank"
    )
    return running_totals.withColumn("total", counts.agg(F.sum("cnt")).scalar()).select(
        "result_rank",
        "cnt",
        (col("cnt") / col("total")).alias("share"),
        (col("so_far") / col("total")).alias("cumulative_share"),
    )


def count_by_query_rank(log: DataFrame) -> DataFrame:
    """Count clicks per exact query and rank."""
    return (
        filter_not_null(log, "query_word", "result_rank")
        .groupBy("query_word", "result_rank")
        .agg(row_count())
    )


def count_by_ordinal_rank(log: DataFrame) -> DataFrame:
    """Count clicks per click ordinal and result rank, with each pair's share of its ordinal and of its rank."""
    counts = (
        filter_not_null(log, "ordinal", "result_rank")
        .groupBy("ordinal", "result_rank")
        .agg(row_count())
    )
    return with_share(
        materialize(counts), ordinal_share="ordinal", rank_share="result_rank"
    )
