"""Mix sources to target weights using Poisson resampling."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridpanel.llm.expressions import nested_literal, let, null_to_empty
from gridpanel.storage.scratch import Lookup, materialize

# Higher rates are sampled as a sum of several draws, which is also Poisson distributed.
_MAX_POISSON_MEAN = 16
# At that mean, the probability of a larger count is below double precision.
_MAX_POISSON_COUNT = 64
# Maximum fan-out of a row within one task before its draws are repartitioned.
DRAWS_PER_STEP = 64
_CHARACTERS_PER_TASK = 256 << 20


def compute_repetition_rates(
    docs: DataFrame,
    weights: Mapping[str, float] | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
) -> DataFrame:
    """Return ``(source, size, target_share, rate)``, where rate is expected copies per document.

    A document's size is its character count plus one. The mix is ``epochs`` times the corpus size,
    split by ``weights`` among the sources present; a source missing from ``weights`` gets rate 0.
    By default, a source's weight is its size to the power of ``1 / temperature``, which upsamples
    small sources. A null source is treated as the empty string.
    """
    if temperature <= 0 or epochs < 0 or min((weights or {}).values(), default=0) < 0:
        raise ValueError(
            "temperature must be positive, and epochs and weights not negative"
        )
    if weights is None:
        weight = F.pow("size", 1 / temperature)
    else:
        weight_map = nested_literal(dict(weights), "map<string, double>")
        weight = F.coalesce(F.try_element_at(weight_map, F.col("source")), F.lit(0.0))
    size = F.sum(F.length(null_to_empty("text")) + 1).alias("size")
    sources = materialize(
        docs.groupBy(null_to_empty("source")).agg(size).withColumn("weight", weight)
    )
    corpus_size, total_weight = sources.agg(F.sum("size"), F.sum("weight")).first()
    share = F.col("weight") / (total_weight or 1.0)
    rate = share * epochs * (corpus_size or 0) / F.col("size")
    return sources.select(
        "source", "size", share.alias("target_share"), rate.alias("rate")
    )


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str, float] | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
    seed: int = 0,
    annotate: bool = False,
) -> DataFrame:
    """Poisson-resample each row at its source's rate and return the rows in a random global order.

    See ``compute_repetition_rates`` for the target rates. Counts and order come from hashes of the
    seed and the row's id, source and text, so reruns and task retries are deterministic. A count
    may be 0: at rate 1, over a third of the documents are dropped while others are repeated.

    All columns pass through unchanged. ``annotate`` adds or replaces ``copy_no``,
    ``repetition_rate`` and ``shuffle_key``, the output sort key. Copies are numbered from 0, with
    gaps at rates over 16, where multiple tasks generate them. Rows with null or very long values
    are sampled normally. Duplicate rows get identical counts and keys. Returns no rows if the
    input is empty or no source has a positive weight.
    """
    rates = compute_repetition_rates(docs, weights, temperature, epochs).filter(
        "rate > 0"
    )
    num_draws = F.ceil(F.col("rate") / _MAX_POISSON_MEAN).cast("int")
    cdf = _poisson_cdf(F.col("rate") / num_draws)
    rate_lookup = Lookup(
        rates.select("*", num_draws.alias("draws"), cdf.alias("chances"))
    )
    max_draws, expected_chars = rate_lookup.rows.selectExpr(
        "max(draws)", "sum(size * rate)"
    ).first()
    shuffle_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_tasks = max(
        int(expected_chars or 0) // _CHARACTERS_PER_TASK, shuffle_partitions
    )
    row_hash = F.xxhash64(
        F.lit(seed), "doc_id", null_to_empty("source"), null_to_empty("text")
    )
    rows = docs.select(
        F.struct("*").alias("row"), null_to_empty("source"), row_hash.alias("identity")
    )

    draws = rows.join(rate_lookup.join_side.filter("draws = 1"), "source").withColumn(
        "draw", F.lit(0)
    )
    if (max_draws or 0) > 1:
        multi_draw_rows = rows.join(rate_lookup.join_side.filter("draws > 1"), "source")
        draws = draws.union(_each_draw(multi_draw_rows, max_draws, num_tasks))
    uniform = (
        F.shiftrightunsigned(F.xxhash64("identity", -1 - F.col("draw")), 11) / 2.0**53
    )
    num_copies = let(
        uniform, lambda u: F.size(F.filter("chances", lambda prob: prob <= u))
    )
    copies = (
        draws.select(
            "row", "identity", "draw", F.posexplode(F.array_repeat("rate", num_copies))
        )
        .toDF("row", "identity", "draw", "place", "repetition_rate")
        .withColumn(
            "copy_no", F.expr(f"bigint(draw) * {_MAX_POISSON_COUNT + 1} + place")
        )
        .withColumn("shuffle_key", F.xxhash64("identity", "copy_no"))
    )
    # The keys are uniformly distributed, so range partitioning needs no sampling pass.
    partition_id = F.expr(
        f"int(shiftright((shiftright(shuffle_key, 32) + {1 << 31}) * {num_tasks}, 32))"
    )
    mixed = copies.repartitionById(num_tasks, partition_id).sortWithinPartitions(
        "shuffle_key"
    )
    if not annotate:
        return mixed.select("row.*")
    extra_cols = ("copy_no", "repetition_rate", "shuffle_key")
    return mixed.withColumn("row", F.col("row").dropFields(*extra_cols)).select(
        "row.*", *extra_cols
    )


def _each_draw(rows: DataFrame, most_draws: int, tasks: int) -> DataFrame:
    """Explode to one row per zero-based ``draw`` in steps, repartitioning after each step."""
    stride = DRAWS_PER_STEP
    rows = rows.withColumn("draw", F.lit(0))
    while stride < most_draws:
        stride *= DRAWS_PER_STEP
    while stride > 1:
        last_draw = (
            F.least(F.col("draw").cast("long") + stride, F.col("draws")).cast("int") - 1
        )
        stride //= DRAWS_PER_STEP
        range_starts = F.explode(F.sequence("draw", last_draw, F.lit(stride)))
        rows = rows.withColumn("draw", range_starts).repartition(
            tasks, "identity", "draw"
        )
    return rows


def _poisson_cdf(mean: Column) -> Column:
    """Return the Poisson CDF as an array of P(X <= k) for k from 0 to ``_MAX_POISSON_COUNT``."""

    def add_term(acc: Column, k: Column) -> Column:
        term = acc.term * mean / k
        cdf = F.array_append(acc.chances, F.element_at(acc.chances, -1) + term)
        return F.struct(term.alias("term"), cdf.alias("chances"))

    initial = F.struct(
        F.exp(-mean).alias("term"), F.array(F.exp(-mean)).alias("chances")
    )
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(_MAX_POISSON_COUNT)), initial, add_term
    ).chances
