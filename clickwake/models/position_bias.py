"""Position bias estimation and debiased relevance scores for search results."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    col,
    collect_set,
    count,
    explode,
    lit,
    ln,
    regr_r2,
    regr_slope,
    size,
    sort_array,
    when,
)

from clickwake.operators.columns import filter_linked_clicks, row_count
from clickwake.operators.ranks import filter_organic_clicks
from clickwake.operators.skew import Salting
from clickwake.sources.scratch import materialize

# The exponent is grid-searched in steps of 1/20, up to _GRID_RADIUS steps on either side of the current best.
_GRID_STEPS_PER_UNIT = 20
_GRID_RADIUS = 30


def rank_decay(log: DataFrame) -> DataFrame:
    """Fit a daily least-squares regression of ln(clicks) on ln(rank), over the organic ranks that were clicked."""
    rank_counts = (
        filter_organic_clicks(log).groupBy("log_date", "result_rank").agg(row_count())
    )
    x, y = ln("result_rank"), ln("cnt")
    is_flat = F.min("cnt") == F.max("cnt")
    slope = when(count("*") > 1, when(is_flat, 0.0).otherwise(regr_slope(y, x)))
    return rank_counts.groupBy("log_date").agg(
        count("*").alias("ranks"),
        slope.alias("slope"),
        (avg(y) - slope * avg(x)).alias("intercept"),
        when(~is_flat, regr_r2(y, x)).alias("r_squared"),
    )


def compute_debiased_relevance(log: DataFrame, prior_clicks: float = 2.0) -> DataFrame:
    """Compute the ratio of observed clicks to the clicks expected from rank alone, per query and URL.

    In the position-based click model, a result at rank r is examined with probability ``r ** -exponent``,
    its ``examination``. ``expected_clicks`` distributes the query's clicks over its results in proportion to
    examination. ``relevance`` is 1 for an average result of the query; ``prior_clicks`` smooths rarely clicked
    results towards 1.
    """
    clicks = filter_linked_clicks(filter_organic_clicks(log))
    click_counts = materialize(
        clicks.groupBy("query_word", "url", "result_rank").agg(row_count())
    )
    # Inverse propensity weighting: a click at a rarely examined rank represents many impressions.
    impressions = F.sum(
        col("cnt") * F.pow("result_rank", estimate_examination_exponent(click_counts))
    )
    result_stats = click_counts.groupBy("query_word", "url").agg(
        F.sum("cnt").alias("cnt"), (F.sum("cnt") / impressions).alias("examination")
    )
    query_stats = result_stats.groupBy("query_word").agg(
        (F.sum("cnt") / F.sum("examination")).alias("clicks_if_seen")
    )
    expected_clicks = col("clicks_if_seen") * col("examination")
    return (
        Salting.measure(click_counts, "query_word")
        .join(result_stats, query_stats, "query_word")
        .select(
            *result_stats.columns,
            expected_clicks.alias("expected_clicks"),
            ((col("cnt") + prior_clicks) / (expected_clicks + prior_clicks)).alias(
                "relevance"
            ),
        )
    )


def estimate_examination_exponent(click_counts: DataFrame) -> float:
    """Return the maximum a posteriori exponent, given click counts ``cnt`` per query, URL and rank.

    The overall decay of clicks with rank overestimates the exponent, because better results are also ranked higher.
    Only results observed at multiple ranks are used, since their relevance is constant and cancels out. Ranks are
    observed only through clicks, so a rank with a single click counts as observed but its click is excluded from the
    likelihood. A weak prior is centred on 1.
    """
    effective_clicks = when(col("cnt") > 1, col("cnt")).otherwise(0)
    multi_rank_results = (
        click_counts.groupBy("query_word", "url")
        .agg(
            sort_array(collect_set("result_rank")).alias("ranks"),
            F.sum(effective_clicks).alias("votes"),
            F.sum(effective_clicks * ln("result_rank")).alias("log_ranks"),
        )
        .filter((size("ranks") > 1) & (col("votes") > 0))
    )
    rank_set_stats = multi_rank_results.groupBy("ranks").agg(
        F.sum("votes").alias("votes"), F.sum("log_ranks").alias("log_ranks")
    )
    exponent = col("exponent")
    exposure = aggregate(
        "ranks", lit(0.0), lambda acc, rank: acc + F.pow(rank, -exponent)
    )
    log_likelihood = F.sum(-exponent * col("log_ranks") - col("votes") * ln(exposure))
    # The log-likelihood is concave, so a maximum in the interior of the grid is the global maximum.
    centre = _GRID_RADIUS
    while True:
        grid = {
            step / _GRID_STEPS_PER_UNIT: step
            for step in range(centre - _GRID_RADIUS, centre + _GRID_RADIUS + 1)
        }
        candidates = rank_set_stats.withColumn("exponent", explode(lit(list(grid))))
        log_likelihoods = dict(
            candidates.groupBy("exponent").agg(log_likelihood).collect()
        )
        _, best_exponent = max(
            (log_likelihoods.get(value, 0.0) - (value - 1) ** 2 / 2, value)
            for value in grid
        )
        if abs(grid[best_exponent] - centre) < _GRID_RADIUS:
            return best_exponent
        centre = grid[best_exponent]
