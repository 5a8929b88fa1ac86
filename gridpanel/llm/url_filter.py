"""Filter URLs with explicit rules, falling back to a character n-gram likelihood ratio.

One Markov model is trained on the URLs that the rules allow and another on those they block. Rare
contexts are skipped, making the models variable-order, and Witten-Bell smoothing interpolates the
remaining orders. A URL's score is its per-character log-likelihood under the block model minus
that under the allow model. Scores are calibrated to probabilities on held-out URLs. Rows are
processed with built-in Spark functions only.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridpanel.llm.expressions import nested_literal, null_to_empty
from gridpanel.storage.scratch import Lookup, materialize, materialize_result

VERDICTS = ("allow", "block")

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_BEFORE_START, _AFTER_END = "\x02", "\x03"
_UNSEEN_CHARACTER_PROBABILITY = 1 / 256
_CALIBRATION_FOLDS = 5
_MIN_VARIANCE = 1e-6


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a path prefix on a lowercase host and its subdomains."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if self.verdict not in VERDICTS:
            raise ValueError(f"a verdict is one of {VERDICTS}, not {self.verdict!r}")


@materialize_result
def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    max_order: int = 4,
    min_context_count: int = 3,
    block_above: float = 0.5,
) -> DataFrame:
    """Return ``(page_id, host, path, rule, verdict, log_ratio, block_chance)`` per page ``url``.

    The longest matching rule applies, and block rules win ties. A URL that matches no rule is
    blocked if its ``block_chance`` exceeds ``block_above``. Unless the rules yield training
    examples of both verdicts, ``block_chance`` is null and unmatched URLs are allowed.

    A null URL is treated as empty. A URL without ``://`` has an empty host and path. Each row is
    classified on its full URL, even if its id is null or duplicated, but URLs are deduplicated for
    training. Other columns are not read, and empty input returns no rows.
    """
    if max_order < 0:
        raise ValueError("max_order must not be negative")
    host, path = (F.regexp_extract("url", _HOST_AND_PATH, group) for group in (1, 2))
    parsed = materialize(
        pages.select("page_id", null_to_empty("url"))
        .withColumns(
            {"host": F.translate(host, ascii_uppercase, ascii_lowercase), "path": path}
        )
        .withColumn("rule", _longest_matching_rule(rules))
    )
    is_held_out = F.pmod(F.xxhash64("url"), F.lit(_CALIBRATION_FOLDS)) == 0
    urls = parsed.select(
        "url", F.col("rule.verdict").alias("label"), is_held_out.alias("held_out")
    )
    scored = _add_log_ratios(urls.distinct(), max_order, min_context_count)
    model_verdict = F.when(F.col("block_chance") > block_above, "block").otherwise(
        "allow"
    )
    return (
        parsed.join(
            scored.withColumn("block_chance", _calibrate_block_probability(scored)),
            "url",
        )
        .withColumn("verdict", F.coalesce("rule.verdict", model_verdict))
        .withColumn("rule", F.concat("rule.host", "rule.path"))
        .select(
            "page_id", "host", "path", "rule", "verdict", "log_ratio", "block_chance"
        )
    )


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    sorted_rules = sorted(
        rules, key=lambda rule: (len(rule.host + rule.path), rule.verdict)
    )
    rules_array = nested_literal(
        [asdict(rule) for rule in reversed(sorted_rules)],
        "array<struct<verdict string, host string, path string>>",
    )

    def matches_url(rule: Column) -> Column:
        url_host, rule_host = (
            F.concat(F.lit("."), host) for host in (F.col("host"), rule.host)
        )
        return url_host.endswith(rule_host) & F.col("path").startswith(rule.path)

    return F.get(F.filter(rules_array, matches_url), 0)


def _add_log_ratios(
    urls: DataFrame, max_order: int, min_context_count: int
) -> DataFrame:
    """Add ``log_ratio`` to distinct URLs. Each n-gram is a character and its longest context."""
    indexed_urls = materialize(
        urls.withColumn("url_no", F.monotonically_increasing_id())
    )
    padded = F.concat(F.lit(_BEFORE_START * max_order), "url", F.lit(_AFTER_END))
    ngram_array = F.regexp_extract_all(
        padded, F.lit(f"(?s)(?=(.{{{max_order + 1:d}}}))."), 1
    )
    ngrams = indexed_urls.select(
        "url_no", "label", "held_out", F.explode(ngram_array).alias("gram")
    )
    count_exprs = (
        F.expr(f"count_if(label = '{verdict}' AND NOT held_out) AS {verdict}")
        for verdict in VERDICTS
    )
    counts = materialize(ngrams.groupBy("gram").agg(*count_exprs))
    ratios = Lookup(_ngram_log_ratios(counts, max_order, min_context_count))
    mean_ratios = (
        ngrams.join(ratios.join_side, "gram").groupBy("url_no").agg(F.avg("log_ratio"))
    )
    return materialize(
        indexed_urls.join(mean_ratios.toDF("url_no", "log_ratio"), "url_no")
    )


def _ngram_log_ratios(
    counts: DataFrame, max_order: int, min_context_count: int
) -> DataFrame:
    """Compute a smoothed log ratio per distinct n-gram, so scoring a character is one lookup."""
    suffixes = counts.withColumn(
        "order", F.explode(F.sequence(F.lit(0), F.lit(max_order)))
    )
    suffixes = suffixes.withColumn("ending", F.right("gram", F.col("order") + 1))
    # Window partitions stay small: a context has at most one row per character of the alphabet.
    context_window = Window.partitionBy(F.left("ending", F.length("ending") - 1))

    def build_context_stats(verdict: str) -> Column:
        return F.struct(
            F.col(verdict).alias("hits"),
            F.sum(verdict).over(context_window).alias("trials"),
            F.count_if(F.col(verdict) > 0).over(context_window).alias("kinds"),
        ).alias(verdict)

    def estimate_probability(verdict: str) -> Column:
        def interpolate(lower_order_prob: Column, level: Column) -> Column:
            stats = level[verdict]
            interpolated = (stats.hits + stats.kinds * lower_order_prob) / (
                stats.trials + stats.kinds
            )
            return F.when(
                stats.trials >= max(min_context_count, 1), interpolated
            ).otherwise(lower_order_prob)

        return F.aggregate(
            F.sort_array("levels"), F.lit(_UNSEEN_CHARACTER_PROBABILITY), interpolate
        )

    totals = suffixes.groupBy("ending").agg(
        *(F.sum(verdict).alias(verdict) for verdict in VERDICTS)
    )
    model = Lookup(totals.select("ending", *map(build_context_stats, VERDICTS)))
    return (
        suffixes.drop(*VERDICTS)
        .join(model.join_side, "ending")
        .groupBy("gram")
        .agg(F.collect_list(F.struct("order", *VERDICTS)).alias("levels"))
        .select(
            "gram",
            F.log(estimate_probability("block") / estimate_probability("allow")).alias(
                "log_ratio"
            ),
        )
    )


def _calibrate_block_probability(scored: DataFrame) -> Column:
    """Estimate block probability from per-verdict Gaussians fitted to the held-out scores.

    The Gaussians share a pooled variance. If too few URLs are held out to separate the verdicts,
    ``log_ratio`` is used directly as the log-odds.
    """
    summary = (
        scored.filter("label IS NOT NULL")
        .groupBy("label", "held_out")
        .agg(
            F.expr("count(*) AS urls"),
            F.expr("avg(log_ratio) AS mean"),
            F.expr("var_pop(log_ratio) * count(*) AS squares"),
        )
    )
    split_stats = {(row.label, row.held_out): row for row in summary.collect()}
    if any((verdict, False) not in split_stats for verdict in VERDICTS):
        return F.lit(None).cast("double")
    log_odds = F.col("log_ratio")
    allow, block = (split_stats.get((verdict, True)) for verdict in VERDICTS)
    if allow and block and block.mean > allow.mean:
        variance = max(
            (allow.squares + block.squares) / (allow.urls + block.urls), _MIN_VARIANCE
        )
        slope = (block.mean - allow.mean) / variance
        midpoint = (block.mean + allow.mean) / 2
        log_odds = slope * (log_odds - midpoint) + math.log(block.urls / allow.urls)
    return 1 / (1 + F.exp(-log_odds))
