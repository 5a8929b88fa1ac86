"""Secret detection using known patterns and statistical randomness tests.

Each long string of key-like characters is assigned the narrowest encoding that fits it, then checked
with a chi-squared uniformity test, a runs test and a serial correlation test. Fisher's method
combines the three into one p-value, which is uniform for random strings and small for names and
paths. Short strings pass by chance more often, so the p-value threshold is set per encoding and
length to control the false discovery rate. Rows are processed with built-in Spark functions only.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridpanel.llm.expressions import (
    nested_literal,
    id_and_text,
    let,
    find_regex_matches,
    total,
)
from gridpanel.storage.scratch import materialize

# Tie-break order for spans with the same start offset.
SECRET_KINDS = ("assign", "access", "hex", "random")

_ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
_MIN_ASSIGNED_VALUE_LENGTH = 6
_ACCESS_KEY = "AKIA[A-Z0-9]{16,}"
_HEX_KEY = "[0-9a-f]{24,}"

_PLAIN_WORD_OR_NUMBER = "^(?:[A-Z]?[a-z]+|[A-Z]+|[0-9]+)$"
# Encodings from narrowest to widest. Each letter case occupies one half of an alphabet, so that
# prose fails the runs test.
_ALPHANUMERIC = ascii_uppercase + digits + ascii_lowercase
ENCODINGS = {
    "hex": digits + "abcdef",
    "upper_hex": digits + "ABCDEF",
    "base32": ascii_uppercase + "234567",
    "base36": digits + ascii_lowercase,
    "upper_base36": digits + ascii_uppercase,
    "base62": _ALPHANUMERIC,
    "base64": _ALPHANUMERIC + "+/",
    "base64url": _ALPHANUMERIC + "_-",
}

# Candidate p-value thresholds for each stratum.
_SIGNIFICANCE_LEVELS = (0.001, 0.002, 0.005, 0.01, 0.02, 0.05, 0.1, 0.2, 0.35, 0.5)


def scan_secrets(
    docs: DataFrame, false_discovery_rate: float = 0.05, min_length: int = 20
) -> DataFrame:
    """Return ``(doc_id, spans)`` per row, where each span is ``(start, end, kind)`` in code points.

    The kinds ``assign``, ``access`` and ``hex`` are full matches of fixed patterns. ``random``
    marks a string of at least ``min_length`` characters that passes the randomness tests, whether
    or not it also matches a pattern. Spans are sorted by start, then by ``SECRET_KINDS`` order.

    Null text is treated as empty and has no spans. Each row is scanned in full, even if its id is
    null or duplicated, but thresholds are computed from distinct strings. Other columns are
    ignored, and empty input returns no rows.
    """
    if not 0 <= false_discovery_rate < 1 or min_length < 8:
        raise ValueError(
            "false_discovery_rate must be in [0, 1), and min_length at least 8"
        )
    text = F.col("text")
    scanned_df = materialize(
        docs.select(*id_and_text()).select(
            "doc_id",
            _find_pattern_spans(text).alias("known"),
            _find_candidate_strings(text, min_length).alias("tested"),
        )
    )
    thresholds = _compute_fdr_thresholds(
        scanned_df.select(F.inline("tested")), false_discovery_rate
    )
    threshold_map = nested_literal(thresholds, "map<string, double>")
    random_strings = F.filter(
        "tested",
        lambda candidate: candidate.p_value >= threshold_map[candidate.stratum],
    )
    spans = F.transform(
        F.sort_array(F.concat("known", _to_spans(random_strings, "random"))),
        lambda span: span.withField(
            "kind", F.lit(list(SECRET_KINDS))[span.rank]
        ).dropFields("rank"),
    )
    return scanned_df.select("doc_id", spans.alias("spans"))


def randomness_p_value(string: Column, alphabet: Column) -> Column:
    """Return the p-value for the hypothesis that characters are i.i.d. uniform over ``alphabet``."""
    alphabet_size = F.length(alphabet)
    length = F.length(string)

    def combine_tests(symbols: Column) -> Column:
        def sum_adjacent_pairs(term_fn) -> Column:
            indices = F.sequence(F.lit(1), F.size(symbols) - 1)
            return total(
                F.transform(indices, lambda i: term_fn(symbols[i - 1], symbols[i])),
                "double",
            )

        # Symbols are centered on 0, so a run above or below the median ends at a sign change.
        runs_stat = sum_adjacent_pairs(lambda a, b: F.signum(a * b))
        serial_stat = (
            sum_adjacent_pairs(lambda a, b: a * b)
            * 12
            / (alphabet_size * alphabet_size - 1)
        )
        two_sided_p = [
            2 * _normal_tail(F.abs(stat) / F.sqrt(length - 1))
            for stat in (runs_stat, serial_stat)
        ]
        product = (
            _uniformity_p_value(string, alphabet) * two_sided_p[0] * two_sided_p[1]
        )
        return let(-F.log(product + 1e-300), lambda x: F.exp(-x) * (1 + x + x * x / 2))

    centered = F.transform(
        F.split(string, ""), lambda c: F.position(c, alphabet) - (alphabet_size + 1) / 2
    )
    return let(centered, combine_tests)


def _uniformity_p_value(string: Column, alphabet: Column) -> Column:
    """Return the chi-squared test's p-value, using the Wilson-Hilferty approximation."""
    alphabet_size = F.length(alphabet)
    length = F.octet_length(string)
    squared_counts = F.transform(
        F.split(alphabet, ""),
        lambda c: F.pow(length - F.octet_length(F.replace(string, c)), 2),
    )
    chi_squared = total(squared_counts, "double") * alphabet_size / length - length
    variance = 2 / (9 * (alphabet_size - 1))
    return _normal_tail(
        (F.cbrt(chi_squared / (alphabet_size - 1)) - 1 + variance) / F.sqrt(variance)
    )


def _normal_tail(z_score: Column) -> Column:
    """Return the standard normal upper-tail probability, using Page's logistic approximation."""
    return let(z_score, lambda z: 1 / (1 + F.exp(1.5976 * z + 0.070566 * z * z * z)))


def _find_pattern_spans(text: Column) -> Column:
    assignments = F.filter(
        find_regex_matches(text, _ASSIGNMENT),
        lambda match: F.length(F.regexp_extract(match.text, _ASSIGNMENT, 2))
        >= _MIN_ASSIGNED_VALUE_LENGTH,
    )
    return F.concat(
        _to_spans(assignments, "assign"),
        _to_spans(find_regex_matches(text, _ACCESS_KEY), "access"),
        _to_spans(find_regex_matches(text, _HEX_KEY), "hex"),
    )


def _to_spans(matches: Column, kind: str) -> Column:
    rank = F.lit(SECRET_KINDS.index(kind)).alias("rank")
    return F.transform(
        matches,
        lambda match: F.struct(
            match.start.alias("start"), rank, match.end.alias("end")
        ),
    )


def _find_candidate_strings(text: Column, min_length: int) -> Column:
    """Find and score strings that fit an encoding.

    Candidates are stratified by encoding and length bucket, with two buckets per power of two.
    """
    alphabets = nested_literal(ENCODINGS, "map<string, string>")

    def with_encoding(match: Column) -> Column:
        encodings = (
            F.when(match.text.rlike(f"^[{alphabet}]+$"), name)
            for name, alphabet in ENCODINGS.items()
        )
        is_encoded = ~match.text.rlike(_PLAIN_WORD_OR_NUMBER)
        return match.withField("encoding", F.when(is_encoded, F.coalesce(*encodings)))

    def score_candidate(match: Column) -> Column:
        length_bucket = F.floor(2 * F.log2(match.end - match.start))
        return F.struct(
            match.start.alias("start"),
            match.end.alias("end"),
            F.xxhash64(match.text).alias("fingerprint"),
            F.concat_ws("/", match.encoding, length_bucket).alias("stratum"),
            let(
                alphabets[match.encoding],
                lambda alphabet: randomness_p_value(match.text, alphabet),
            ).alias("p_value"),
        )

    matches = F.transform(
        find_regex_matches(text, f"[A-Za-z0-9+/_-]{{{min_length:d},}}"), with_encoding
    )
    return F.transform(
        F.filter(matches, lambda match: match.encoding.isNotNull()), score_candidate
    )


def _compute_fdr_thresholds(
    candidates_df: DataFrame, false_discovery_rate: float
) -> dict[str, float]:
    """Return the lowest threshold that meets the target FDR for each stratum (fewer than 500).

    Almost no ordinary strings have a p-value of at least 0.5, while half of random strings do. This
    estimates how many strings above any threshold are random (Storey, 2002); the rest are false
    positives. One standard error is added to the count so that a lone key is not missed by chance.
    """
    counts_above = [
        F.count_if(F.col("p_value") >= level) for level in _SIGNIFICANCE_LEVELS
    ]
    estimated_random = 2 * (counts_above[-1] + F.sqrt(counts_above[-1] + 1))
    valid_thresholds = (
        F.when(
            estimated_random * (1 - level) >= (1 - false_discovery_rate) * count, level
        )
        for level, count in zip(_SIGNIFICANCE_LEVELS, counts_above)
    )
    deduped_df = candidates_df.select("stratum", "fingerprint", "p_value").distinct()
    return dict(
        deduped_df.groupBy("stratum").agg(F.coalesce(*valid_thresholds)).collect()
    )
