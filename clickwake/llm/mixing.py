"""Mix sources to target weights by entropy balancing, using only built-in Spark functions.

Based on Hainmueller, "Entropy balancing for causal effects", 2012. Among all capped sampling rates that give each
source its target token count, those closest in relative entropy to sampling every document once are
``min(cap, exp(tilt * size))``, where a source's tilt is the Lagrange multiplier of its constraint. The tilts minimise a
convex dual. Each document has one source, so the Hessian is diagonal and a Newton step is a single aggregation.

Rates are rounded to copy counts by Pareto order sampling (Rosén, 1997), cut off at each source's token target. The mix
therefore reduces to one small rule per source, and applying it shuffles no text as long as Spark can broadcast the
rules. Sources, rules and the size histogram all stay in DataFrames, so any number of sources is supported.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    ceil,
    col,
    count,
    count_if,
    exp,
    explode,
    floor,
    get,
    greatest,
    isnull,
    least,
    lit,
    log,
    log2,
    nullifzero,
    pmod,
    shiftrightunsigned,
    signum,
    spark_partition_id,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from clickwake.llm.rows import pack_row_struct, unpack_row_struct
from clickwake.operators.ordering import with_running_sum
from clickwake.operators.skew import Salting
from clickwake.sources.scratch import materialize

# A source has converged when its expected token count is within this relative tolerance of the target, or half a token.
TOLERANCE = 1e-6
MAX_NEWTON_STEPS = 100

# A source's documents with similar sizes or odds are spread over this many buckets for the running sum.
NUM_RANGE_BUCKETS = 256

# Documents that match on these columns form one stratum and are adjacent in every rounding queue.
_STRATUM_KEYS = ("origin", "size", "ticket")


def with_round_robin_weights(sources: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign the weights round-robin to the sources, sorted in code point order with nulls last."""
    ordered = pack_row_struct(
        sources, place=struct(isnull("source").alias("unnamed"), "source")
    ).orderBy("place")
    partitioned = materialize(
        ordered.withColumns({"part": spark_partition_id(), "all": lit(0)})
    )
    numbered = with_running_sum(partitioned, "number", lit(1), ["all"], "part", "place")
    weight_index = ((col("number") - 1) % len(weights)).cast("int")
    return materialize(
        unpack_row_struct(
            numbered,
            get(lit([float(weight) for weight in weights]), weight_index).alias(
                "weight"
            ),
        )
    )


def with_token_targets(
    sources: DataFrame, budget_share: float, max_copies: int
) -> DataFrame:
    """Add ``target`` to ``(source, source_size, weight)`` by allocating ``budget_share`` times all tokens by weight.

    Each target is capped at ``max_copies`` times its source's size, and the excess is redistributed until no target
    exceeds its cap. Budget that no source can absorb stays unallocated. Null and negative weights are treated as zero.
    """
    weight = greatest(col("weight").cast("double"), lit(0.0))
    max_tokens = col("source_size") * max_copies
    tokens_per_weight, prev_num_capped = 0.0, -1
    while True:
        is_capped = weight * tokens_per_weight >= max_tokens
        total_tokens, num_capped, capped_tokens, uncapped_weight = sources.agg(
            F.sum("source_size"),
            count_if(is_capped),
            F.sum(when(is_capped, max_tokens).otherwise(0)),
            _deterministic_sum(when(~is_capped, weight), decimals=18),
        ).first()
        if num_capped <= prev_num_capped or not uncapped_weight:
            return sources.withColumn(
                "target", least(weight * tokens_per_weight, max_tokens.cast("double"))
            )
        tokens_per_weight = (
            budget_share * total_tokens - capped_tokens
        ) / uncapped_weight
        prev_num_capped = num_capped


def balance_sources(
    docs: DataFrame,
    targets: DataFrame | Callable[[DataFrame], DataFrame],
    size: Column,
    max_copies: int = 2,
    id_column: str = "doc_id",
    source: str = "source",
) -> DataFrame:
    """Compute a copy count for each document so that every source meets its token target in ``(source, target)``.

    ``targets`` may be a function of the ``(source, source_size)`` DataFrame, which saves a pass over the texts.

    Adds ``size``, ``source_size``, ``target``, the tilted ``rate`` and ``copies``, replacing input columns of those
    names. ``copies`` is the rate rounded down or up. Rounding usually changes a source's token count by less than a
    short document, and never by more than half its longest. The result is deterministic.

    Every row is returned once. Null is treated as a regular source. A source without a target gets zero copies, and one
    whose target is unreachably high gets ``max_copies``. A null or negative size is treated as zero; such a document
    does not affect the constraint, so its rate stays 1 unless its source's target is zero. Duplicate rows and null ids
    count as separate documents, and rows with the same id, source and size are interchangeable. Empty input produces
    empty output.
    """
    if max_copies < 1:
        raise ValueError("max_copies must be at least 1")
    rows = pack_row_struct(
        docs,
        origin=_null_safe_source_key(source),
        size=_non_negative_token_count(size),
        ticket=xxhash64(lit("mix"), id_column),
    )
    strata = materialize(
        rows.groupBy(*_STRATUM_KEYS).agg(count("*").alias("documents"))
    )
    histogram = materialize(
        strata.groupBy("origin", "size").agg(F.sum("documents").alias("documents"))
    )
    if callable(targets):
        by_source = histogram.groupBy(col("origin.name").alias("source"))
        targets = targets(
            by_source.agg(F.sum(col("size") * col("documents")).alias("source_size"))
        )
    source_targets = targets.groupBy(
        _null_safe_source_key("source").alias("origin")
    ).agg(F.max("target").cast("double").alias("target"))
    rules = _solve_tilts(histogram, source_targets, max_copies)
    salting = Salting.from_sizes(rules, "origin", "members")

    def apply_rules(df: DataFrame, source_rules: DataFrame) -> DataFrame:
        return _with_rounding_priorities(
            salting.join(df, source_rules, "origin", by=_STRATUM_KEYS).withColumn(
                "rate", _sampling_rate(max_copies)
            )
        )

    # Rates are first rounded towards one copy. Pareto sampling then rounds documents the other way until just short of
    # the target, and the shortest remaining documents, whose rates are closest to one, close the gap.
    rules = _with_queue_cutoff(
        rules, apply_rules(strata, rules), "lottery", col("documents"), floor
    )
    rules = _with_queue_cutoff(
        rules,
        apply_rules(strata, rules),
        "shortest",
        col("documents") - _rounding_quota("lottery"),
        F.round,
    )
    numbered = _with_stratum_row_numbers(apply_rules(rows, rules), rules)
    rounds_away_from_one = col("turn") <= _rounding_quota("lottery") + _rounding_quota(
        "shortest"
    )
    copies = (
        _round_towards_one(col("rate"))
        + signum("tilt") * rounds_away_from_one.cast("int")
    ).cast("int")
    return unpack_row_struct(
        numbered, "size", "source_size", "target", "rate", copies.alias("copies")
    )


def repeat_rows(df: DataFrame, copies: str = "copies") -> DataFrame:
    """Repeat each row by the count in the ``copies`` column. Rows with a null or zero count are dropped."""
    repeated = pack_row_struct(df, times=col(copies)).select(
        "row", explode(array_repeat(lit(True), col("times")))
    )
    return repeated.select("row.*")


def _solve_tilts(
    histogram: DataFrame, targets: DataFrame, max_copies: int
) -> DataFrame:
    """Solve for each source's ``tilt`` with Newton's method, safeguarded by a shrinking bracket.

    ``missing`` is the number of tokens by which the source misses its target if every rate is rounded towards one.
    """
    size = col("size")
    tilt = col("tilt")
    target = col("target")
    tokens = size * col("documents")
    rate = _sampling_rate(max_copies)
    sources = materialize(_initialize_tilts(histogram, targets, max_copies))
    salting = Salting.from_sizes(sources, "origin", "sizes")

    for _ in range(MAX_NEWTON_STEPS):
        tilted = salting.join(histogram, sources, "origin")
        if sources.filter("NOT balanced").isEmpty():
            gap = signum(tilt) * (target - F.sum(tokens * _round_towards_one(rate)))
            missing = greatest(gap, lit(0.0)).alias("missing")
            by_source = tilted.groupBy("origin", "source_size", "target", "tilt")
            return materialize(
                by_source.agg(missing, F.sum("documents").alias("members"))
            )
        dual = tilted.groupBy(*sources.columns).agg(
            (_deterministic_sum(tokens * rate) - target).alias("gradient"),
            _deterministic_sum(when(rate < max_copies, tokens * rate * size)).alias(
                "curvature"
            ),
        )
        gradient = col("gradient")
        converged = col("balanced") | (
            F.abs(gradient) <= greatest(target * TOLERANCE, lit(0.5))
        )
        low = when(gradient < 0, tilt).otherwise(col("low"))
        high = when(gradient > 0, tilt).otherwise(col("high"))
        newton_tilt = tilt - try_divide(gradient, col("curvature"))
        geometric_midpoint = signum(tilt) * sqrt(low * high)
        next_tilt = (
            when(converged, tilt)
            .when((newton_tilt > low) & (newton_tilt < high), newton_tilt)
            .otherwise(geometric_midpoint)
        )
        updates = {"tilt": next_tilt, "low": low, "high": high, "balanced": converged}
        sources = materialize(dual.withColumns(updates).select(*sources.columns))
    raise ArithmeticError(f"the tilts have not converged in {MAX_NEWTON_STEPS} steps")


def _initialize_tilts(
    histogram: DataFrame, targets: DataFrame, max_copies: int
) -> DataFrame:
    """Compute each source's initial tilt and search bracket.

    A source has rates on both sides of its mean rate, so its minimum and maximum document sizes bound its tilt.
    """
    size = col("size")
    target = col("target")
    total = col("source_size")
    sources = histogram.groupBy("origin").agg(
        count("*").alias("sizes"),
        F.sum(size * col("documents")).alias("source_size"),
        _deterministic_sum(size.cast("double") * size * col("documents")).alias(
            "squares"
        ),
        F.min(nullifzero(size)).alias("shortest"),
        F.max(nullifzero(size)).alias("longest"),
    )
    sources = sources.join(targets, "origin", "left").fillna({"target": 0.0})
    is_at_bound = (target <= 0) | (target >= total * max_copies)
    log_mean_rate = log(try_divide(target, total))
    bounds = [log_mean_rate / col("shortest"), log_mean_rate / col("longest")]
    tilt = when(is_at_bound, float(max_copies)).otherwise(
        log_mean_rate * total / col("squares")
    )
    initial_state = {
        "tilt": tilt,
        "low": least(*bounds),
        "high": greatest(*bounds),
        "balanced": is_at_bound,
    }
    return sources.withColumns(initial_state).drop("squares", "shortest", "longest")


def _sampling_rate(max_copies: int) -> Column:
    return when(col("target") <= 0, 0.0).otherwise(
        least(exp(col("tilt") * col("size")), lit(float(max_copies)))
    )


def _round_towards_one(rate: Column) -> Column:
    return when(rate < 1, ceil(rate)).otherwise(floor(rate))


def _with_rounding_priorities(df: DataFrame) -> DataFrame:
    """Add each stratum's sort keys in the two queues for rounding away from one. Both are null for an integer rate.

    ``lottery`` is the Pareto sampling key. It compares a uniform random number with the fraction lost to rounding, so
    that fraction acts as the selection probability.
    """
    size = col("size")
    id_hash = col("ticket")
    rate = col("rate")
    # For a near-zero rate the fraction would round to 1, where the odds are undefined.
    fraction = least(F.abs(rate - _round_towards_one(rate)), lit(1 - 2**-53))
    uniform = (shiftrightunsigned(xxhash64(id_hash, size), 12) + 0.5) / 2**52
    log_odds = log(uniform / (1 - uniform)) - log(fraction / (1 - fraction))
    buckets = {
        "lottery": floor(log_odds * NUM_RANGE_BUCKETS),
        "shortest": floor(2 * log2(size)) * NUM_RANGE_BUCKETS
        + pmod(id_hash, NUM_RANGE_BUCKETS),
    }
    sort_keys = {
        queue: struct(bucket.alias("run"), size, id_hash)
        for queue, bucket in buckets.items()
    }
    return df.withColumns(
        {queue: when(fraction > 0, sort_key) for queue, sort_key in sort_keys.items()}
    )


def _with_queue_cutoff(
    rules: DataFrame,
    strata: DataFrame,
    queue: str,
    num_candidates: Column,
    round_fn: Callable[[Column], Column],
) -> DataFrame:
    """Select up to ``num_candidates`` documents per stratum in queue order, until a source's token gap is filled.

    Adds ``<queue>_cut``, which describes the last stratum reached: its sort key (``place``), its document count
    (``documents``) and the number selected (``admitted``).
    """
    size, missing = col("size"), col("missing")
    queued = strata.select(
        "origin",
        "size",
        "documents",
        "missing",
        queue,
        f"{queue}.run",
        num_candidates.alias("waiting"),
    )
    tokens = size * col("waiting")
    cumulative = with_running_sum(
        queued.filter("run IS NOT NULL AND waiting > 0"),
        "sum",
        tokens,
        ["origin"],
        "run",
        queue,
    )
    remaining = missing - (col("sum") - tokens)
    num_selected = least(round_fn(remaining / size).cast("long"), "waiting").alias(
        "admitted"
    )
    last_stratum = F.max(struct(col(queue).alias("place"), "documents", num_selected))
    cutoffs = (
        cumulative.filter(remaining >= 0)
        .groupBy("origin")
        .agg(last_stratum.alias("cut"), F.min(remaining).alias("left"))
    )
    still_missing = col("left") - col("cut.admitted") * col("cut.place.size")
    updated_rules = rules.join(cutoffs, "origin", "left").withColumn(
        "missing", still_missing
    )
    return materialize(
        updated_rules.select(*rules.columns, col("cut").alias(f"{queue}_cut"))
    )


def _rounding_quota(queue: str) -> Column:
    """Return the maximum number of a stratum's documents that the queue's cutoff selects."""
    sort_key = col(queue)
    cutoff = col(f"{queue}_cut")
    return (
        when(sort_key < cutoff["place"], col("members"))
        .when(sort_key == cutoff["place"], cutoff["admitted"])
        .otherwise(0)
    )


def _with_stratum_row_numbers(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``turn``, a 1-based row number within each stratum that a cutoff may split.

    All other strata are rounded as a unit, so their rows all get 1.
    """
    cutoffs = {queue: col(f"{queue}_cut") for queue in ("lottery", "shortest")}
    if rules.filter(
        greatest(*(cutoff["documents"] for cutoff in cutoffs.values())) > 1
    ).isEmpty():
        return df.withColumn("turn", lit(1))
    at_cutoffs = [
        (col(queue) == cutoff["place"]) & (cutoff["documents"] > 1)
        for queue, cutoff in cutoffs.items()
    ]
    is_boundary = greatest(lit(False), *at_cutoffs)
    # Only the partition id distinguishes these rows, so materialize it with them to keep it stable.
    boundary_rows = materialize(
        df.filter(is_boundary).withColumn("part", spark_partition_id())
    )
    numbered = with_running_sum(
        boundary_rows, "turn", lit(1), _STRATUM_KEYS, "part", "part"
    )
    return (
        df.filter(~is_boundary)
        .withColumn("turn", lit(1))
        .unionByName(numbered.drop("part"))
    )


def _null_safe_source_key(source: str) -> Column:
    """Wrap the source in a struct to make a null-safe join key."""
    return struct(col(source).alias("name"))


def _non_negative_token_count(size: Column) -> Column:
    return greatest(size.cast("long"), lit(0))


def _deterministic_sum(values: Column, decimals: int = 6) -> Column:
    """Sum as decimals so that the result does not depend on row order."""
    return F.sum(values.cast(f"decimal(38, {decimals})")).cast("double")
