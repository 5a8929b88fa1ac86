"""Language-agnostic quality filtering based on a document's distance from typical text.

Each document has three histograms: character classes, common words, and word kinds (with or without
letters). Each is compared with a language's reference by Jensen-Shannon distance. Short texts have
more sampling noise, so the distance threshold grows as the sample shrinks.
Rows are processed with built-in Spark functions only.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import asdict, astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridpanel.llm.expressions import nested_literal, id_and_text, let, total
from gridpanel.llm.selection import exclude_documents
from gridpanel.operators.reshape import with_pushdown_barrier, create_literal_df
from gridpanel.storage.scratch import materialize, materialize_result

# Most characters are lowercase or caseless letters or whitespace. The rest are classified below.
_ORDINARY = r"[a-z\x20\x09-\x0D\p{Ll}\p{Lo}\p{Lm}\p{M}]+"
_SYMBOLS = "#*$%&|<>"
_MARKED_CLASSES = (r"\p{Lu}\p{Lt}", r"\p{N}", ".,;:", "!?", _SYMBOLS)

# Only short words without uppercase letters are candidates for a language's common words.
_FUNCTION_WORD = r"\A[\p{Ll}\p{Lo}\p{M}]+\z"
_MAX_FUNCTION_WORD_LENGTH = 5
# Shortlist size as a multiple of the number of common words. Affects performance only.
_SHORTLIST_FACTOR = 4

_LETTERLESS_WORD = r"\A\P{L}++\z"

# Label of the reference pooled across all documents. It has no common words.
_POOLED_LANG = "*"
_REFERENCE_SCHEMA = (
    "lang string, words array<string>, word_shares array<double>, class_shares array<double>, "
    "kind_shares array<double>, documents long, vouches boolean"
)


@dataclass(frozen=True)
class QualityRules:
    """Document quality thresholds and settings for fitting language references."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_class_distance: float = 0.22
    max_word_distance: float = 0.2
    # Relative to prose, reached when about a quarter of the words have no letters, as in a menu.
    max_kind_distance: float = 0.35
    # Shorter documents have too few common words for a reliable test.
    min_words_for_word_test: int = 80
    # Tolerance on top of the maximum distances, as a multiple of the expected sampling divergence.
    chance_allowance: float = 2.0
    common_words: int = 24
    min_reference_documents: int = 10
    # Minimum fraction of all inlier documents a label needs to be a fallback for other labels.
    min_vouching_share: float = 0.05


@dataclass(frozen=True)
class LanguageReference:
    """Reference histograms for one language. The last ``word_shares`` bin covers all other words.

    ``documents`` is the number of documents averaged. ``vouches`` marks a fallback for other labels.
    """

    lang: str
    words: Sequence[str]
    word_shares: Sequence[float]
    class_shares: Sequence[float]
    kind_shares: Sequence[float]
    documents: int
    vouches: bool = True


DEFAULT_RULES = QualityRules()


@materialize_result
def evaluate_quality(
    docs: DataFrame,
    rules: QualityRules = DEFAULT_RULES,
    references: Sequence[LanguageReference] | None = None,
) -> DataFrame:
    """Return counts, distances and a ``kept`` flag for each ``(doc_id, text, lang)`` row.

    ``base_failed`` flags documents with too few words, or too many words in repeated trigrams.
    Other documents are kept if all distances to ``reference_lang`` are within their thresholds.
    The document's own language is tried first, then the nearest fallback reference, so a wrong or
    null ``lang`` is tolerated. The word test is skipped if the label has no reference.

    If ``references`` is omitted, they are fitted on ``docs``. A reference is a fallback only if it
    has enough documents and is close to the overall corpus, so junk with its own label cannot let
    other junk pass. If none qualifies, the pooled reference is the fallback.

    Null text is treated as empty and fails. Each row is evaluated in full and independently, even
    if its id is null or duplicated. Ties between references are broken by name. Other columns are
    ignored, and empty input returns no rows.
    """
    if references is None:
        metrics_df, references = _measure_and_fit(docs, rules)
    else:
        is_common = _make_vocabulary_filter([ref.words for ref in references])
        metrics_df = _count_common_words(
            _compute_text_metrics(docs, is_common, rules), is_common
        )
    all_refs = _as_literal(references)
    is_known = F.col("lang").isNull() | F.col("lang").isin(
        [ref.lang for ref in references]
    )
    fallback_refs = _as_literal([ref for ref in references if ref.vouches])
    nearest = let(
        _compare_to_nearest_reference(
            F.filter(all_refs, lambda ref: ref.lang == F.col("lang")), is_known, rules
        ),
        lambda lang_match: F.when(lang_match.excess <= 1, lang_match).otherwise(
            F.least(
                lang_match,
                _compare_to_nearest_reference(fallback_refs, is_known, rules),
            )
        ),
    )
    scored_df = with_pushdown_barrier(
        metrics_df, "nearest", F.when(~F.col("base_failed"), nearest)
    )
    exceeds_threshold = F.coalesce(F.col("nearest.excess") > 1, F.lit(False))
    return scored_df.select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        "base_failed",
        (~F.col("base_failed") & ~exceeds_threshold).alias("kept"),
        F.col("nearest.lang").alias("reference_lang"),
        "nearest.class_distance",
        "nearest.word_distance",
        "nearest.kind_distance",
    )


def drop_low_quality(docs: DataFrame, rules: QualityRules = DEFAULT_RULES) -> DataFrame:
    """Drop rows whose id is null or belongs to a rejected row, preserving all columns."""
    return exclude_documents(docs, evaluate_quality(docs, rules).filter("NOT kept"))


def fit_references(
    trusted_docs: DataFrame, rules: QualityRules = DEFAULT_RULES
) -> list[LanguageReference]:
    """Fit language references on mostly clean documents, for evaluating other corpora."""
    return _measure_and_fit(trusted_docs, rules)[1]


def jensen_shannon_distance(left: Column, right: Column) -> Column:
    """Return the distance between two probability arrays: 0 if identical, 1 if disjoint."""

    def kl_term(p: Column, q: Column) -> Column:
        return F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)

    terms = F.zip_with(left, right, lambda p, q: (kl_term(p, q) + kl_term(q, p)) / 2)
    return F.sqrt(F.greatest(total(terms, "double"), F.lit(0.0)))


def _measure_and_fit(
    docs: DataFrame, rules: QualityRules
) -> tuple[DataFrame, list[LanguageReference]]:
    raw_metrics_df = _compute_text_metrics(
        docs, lambda word: F.length(word) <= _MAX_FUNCTION_WORD_LENGTH, rules
    )
    words_by_lang = _find_common_words(raw_metrics_df, rules)
    metrics_df = _count_common_words(
        raw_metrics_df, _make_vocabulary_filter(list(words_by_lang.values()))
    )
    candidates = _inlier_histograms(
        metrics_df, words_by_lang | {_POOLED_LANG: []}, rules
    )
    return metrics_df, _validate_references(docs.sparkSession, candidates, rules)


def _inlier_histograms(
    metrics_df: DataFrame, words_by_lang: dict[str, list[str]], rules: QualityRules
) -> list[LanguageReference]:
    """Average the histograms per language and across the corpus, excluding outliers."""
    labels = F.array_distinct(F.array("lang", F.lit(_POOLED_LANG)))
    valid_df = metrics_df.filter("NOT base_failed").drop("doc_id")
    # Deduplicate so that copies of one document cannot dominate a language's reference.
    deduped_df = materialize(
        _deduplicate_rows(valid_df, "common_words", "common_counts")
    )
    labeled_df = deduped_df.withColumn("lang", F.explode(labels)).filter(
        F.col("lang").isin(list(words_by_lang))
    )
    initial_refs = _as_literal(
        _mean_histograms(labeled_df, dict.fromkeys(words_by_lang, []), rules)
    )
    lang_ref = F.get(F.filter(initial_refs, lambda ref: ref.lang == F.col("lang")), 0)
    return _mean_histograms(
        labeled_df.filter(_is_within_limits(lang_ref, rules)), words_by_lang, rules
    )


def _is_within_limits(reference: Column, rules: QualityRules) -> Column:
    """Check the character-class and word-kind distance thresholds, with no sampling tolerance."""

    def check_distances(ref: Column) -> Column:
        class_distance = jensen_shannon_distance(
            F.col("class_shares"), ref.class_shares
        )
        kind_distance = jensen_shannon_distance(F.col("kind_shares"), ref.kind_shares)
        return (class_distance <= rules.max_class_distance) & (
            kind_distance <= rules.max_kind_distance
        )

    return let(reference, check_distances)


def _validate_references(
    spark: SparkSession, candidates: list[LanguageReference], rules: QualityRules
) -> list[LanguageReference]:
    """Flag fallback references and drop those with too few letters to be natural language.

    A language keeps its reference even if its script's character classes differ from the corpus.
    """
    pooled_refs = [ref for ref in candidates if ref.lang == _POOLED_LANG]
    corpus_ref = F.get(_as_literal(pooled_refs), 0)
    has_enough_docs = (
        F.col("documents") >= rules.min_vouching_share * corpus_ref.documents
    )
    kind_distance = jensen_shannon_distance(
        F.col("kind_shares"), corpus_ref.kind_shares
    )
    languages_df = (
        create_literal_df(spark, map(astuple, candidates), _REFERENCE_SCHEMA)
        .filter(
            (F.col("lang") != _POOLED_LANG) & (kind_distance <= rules.max_kind_distance)
        )
        .withColumn(
            "vouches",
            F.coalesce(
                has_enough_docs & _is_within_limits(corpus_ref, rules), F.lit(False)
            ),
        )
    )
    references = [LanguageReference(*row) for row in languages_df.collect()]
    return (
        references
        if any(ref.vouches for ref in references)
        else references + pooled_refs
    )


def _find_common_words(
    metrics_df: DataFrame, rules: QualityRules
) -> dict[str, list[str]]:
    """Return the top short words by document frequency for each language with enough documents.

    Only documents that pass the base rules are included, and duplicates count once.

    Deduplication shuffles one row per document, so each row carries only a shortlist: the most
    frequent words before deduplication. The lowest shortlisted count is an upper bound for all other
    words. If that bound reaches the common words' counts, the language is recounted with all words.
    """
    valid_df = metrics_df.filter("lang IS NOT NULL AND NOT base_failed")
    all_words = F.array_distinct("candidates")

    def count_deduplicated(df: DataFrame, words: Column) -> dict[str, dict[str, int]]:
        words_df = df.select("lang", "fingerprint", words.alias("used"))
        return _top_words_by_language(
            _deduplicate_rows(words_df, "used"), rules.common_words, rules
        )

    shortlist_size = _SHORTLIST_FACTOR * rules.common_words
    upper_bounds = _top_words_by_language(
        valid_df.withColumn("used", all_words), shortlist_size, rules
    )
    shortlists = {lang: list(counts) for lang, counts in upper_bounds.items()}
    shortlist = nested_literal(shortlists, "map<string, array<string>>")[F.col("lang")]
    counts_by_lang = count_deduplicated(
        valid_df, F.array_intersect(shortlist, "candidates")
    )
    langs_to_recount = [
        lang
        for lang, counts in counts_by_lang.items()
        if counts and len(upper_bounds[lang]) == shortlist_size
        if min(counts.values()) <= min(upper_bounds[lang].values())
    ]
    if langs_to_recount:
        counts_by_lang |= count_deduplicated(
            valid_df.filter(F.col("lang").isin(langs_to_recount)), all_words
        )
    return {lang: sorted(counts) for lang, counts in counts_by_lang.items()}


def _top_words_by_language(
    df: DataFrame, limit: int, rules: QualityRules
) -> dict[str, dict[str, int]]:
    """Return the top ``used`` words and counts, in rank order, per language with enough rows."""
    # An empty string is appended to each document as a sentinel, so its count is the document count.
    is_sentinel = F.col("word") == ""
    rank_window = Window.partitionBy("lang").orderBy(
        is_sentinel.desc(), F.desc("count"), "word"
    )
    ranked_words = F.sort_array(F.collect_list(F.struct("rank", "word", "count")))
    top_words_df = (
        df.select("lang", F.explode(F.array_append("used", "")).alias("word"))
        .groupBy("lang", "word")
        .agg(
            F.when(
                is_sentinel | F.col("word").rlike(_FUNCTION_WORD), F.count("*")
            ).alias("count")
        )
        .withColumn("rank", F.row_number().over(rank_window))
        .filter(F.col("count").isNotNull() & (F.col("rank") <= limit + 1))
        .groupBy("lang")
        .agg(F.min_by("count", "word").alias("documents"), ranked_words.alias("words"))
        .filter(F.col("documents") >= rules.min_reference_documents)
    )
    return {
        row.lang: {word: count for _, word, count in row.words[1:]}
        for row in top_words_df.collect()
    }


def _deduplicate_rows(df: DataFrame, *array_columns: str) -> DataFrame:
    """Return distinct rows, shuffling the given word or count arrays as space-delimited strings.

    This shrinks the shuffle, since even the shortest word takes 16 bytes in an array.
    """
    dtypes = dict(df.dtypes)
    serialized = {
        name: F.array_join(F.col(name).cast("array<string>"), " ")
        for name in array_columns
    }
    deserialized = {
        name: F.array_remove(F.split(name, " "), "").cast(dtypes[name])
        for name in array_columns
    }
    return df.withColumns(serialized).distinct().withColumns(deserialized)


def _mean_histograms(
    metrics_df: DataFrame, words_by_lang: dict[str, list[str]], rules: QualityRules
) -> list[LanguageReference]:
    lang_words = nested_literal(words_by_lang, "map<string, array<string>>")[
        F.col("lang")
    ]
    histograms = F.concat(_word_frequencies(lang_words), "class_shares", "kind_shares")
    # Sum in fixed point (integer millionths) so the result does not depend on row order.
    mean = F.sum(F.rint(F.col("share") * 1e6).cast("long")) / 1e6 / F.count("*")
    means_df = (
        metrics_df.select("lang", F.posexplode(histograms).alias("bin", "share"))
        .groupBy("lang", "bin")
        .agg(mean.alias("share"), F.expr("count(*) AS documents"))
        .filter(F.col("documents") >= rules.min_reference_documents)
        .groupBy("lang", "documents")
        .agg(F.sort_array(F.collect_list(F.struct("bin", "share")))["share"])
    )
    references = []
    for lang, n_docs, bins in sorted(means_df.collect()):
        n_word_bins = len(words_by_lang[lang]) + 1
        frequencies = bins[:n_word_bins], bins[n_word_bins:-2], bins[-2:]
        references.append(
            LanguageReference(lang, words_by_lang[lang], *frequencies, n_docs)
        )
    return references


def _as_literal(references: Sequence[LanguageReference]) -> Column:
    return nested_literal(
        list(map(asdict, references)), f"array<struct<{_REFERENCE_SCHEMA}>>"
    )


def _compare_to_nearest_reference(
    references: Column, is_known: Column, rules: QualityRules
) -> Column:
    """Return the comparison with the lowest ``excess`` (its maximum distance-to-threshold ratio)."""

    def adjust_threshold(max_distance: float, histogram: Column) -> Column:
        # Characters in a word are not independent, so all tests use the word count as sample size.
        sampling_divergence = (F.size(histogram) - 1) / (
            8 * math.log(2) * F.col("n_words")
        )
        return F.sqrt(max_distance**2 + rules.chance_allowance * sampling_divergence)

    def compare(reference: Column) -> Column:
        def build_result(distances: Column) -> Column:
            class_excess = distances[0] / adjust_threshold(
                rules.max_class_distance, reference.class_shares
            )
            word_excess = distances[1] / adjust_threshold(
                rules.max_word_distance, reference.word_shares
            )
            kind_excess = distances[2] / adjust_threshold(
                rules.max_kind_distance, reference.kind_shares
            )
            use_word_test = is_known & (
                F.col("n_words") >= rules.min_words_for_word_test
            )
            excess = F.greatest(
                class_excess, kind_excess, F.when(use_word_test, word_excess)
            )
            return F.struct(
                excess.alias("excess"),
                reference.lang.alias("lang"),
                distances[0].alias("class_distance"),
                distances[1].alias("word_distance"),
                distances[2].alias("kind_distance"),
            )

        class_distance = jensen_shannon_distance(
            F.col("class_shares"), reference.class_shares
        )
        word_distance = jensen_shannon_distance(
            _word_frequencies(reference.words), reference.word_shares
        )
        kind_distance = jensen_shannon_distance(
            F.col("kind_shares"), reference.kind_shares
        )
        return let(F.array(class_distance, word_distance, kind_distance), build_result)

    return F.array_min(F.transform(references, compare))


def _word_frequencies(words: Column) -> Column:
    """Return each given word's relative frequency in a document, plus a final bin for all others."""

    def get_frequency(word: Column) -> Column:
        position = F.array_position("common_words", word).cast("int")
        return F.coalesce(F.get("common_counts", position - 1), F.lit(0)) / F.col(
            "n_words"
        )

    return let(
        F.transform(words, get_frequency),
        lambda freqs: F.array_append(
            freqs, F.greatest(1 - total(freqs, "double"), F.lit(0.0))
        ),
    )


def _make_vocabulary_filter(
    word_lists: list[Sequence[str]],
) -> Callable[[Column], Column]:
    vocabulary = sorted({word for words in word_lists for word in words})
    return lambda word: word.isin(vocabulary)


def _count_common_words(
    metrics_df: DataFrame, is_common: Callable[[Column], Column]
) -> DataFrame:
    """Replace the candidate words with common-word counts and materialize the narrower table."""
    counts_df = metrics_df.withColumn(
        "common", F.sort_array(F.filter("candidates", is_common))
    ).select(
        "*",
        F.array_distinct("common").alias("common_words"),
        _run_lengths(F.col("common")).alias("common_counts"),
    )
    return materialize(counts_df.drop("fingerprint", "candidates", "common"))


def _compute_text_metrics(
    docs: DataFrame, is_candidate: Callable[[Column], Column], rules: QualityRules
) -> DataFrame:
    """Compute all per-document metrics in a single pass and materialize them."""
    lines = F.filter(
        F.split("text", "\n"), lambda line: F.ltrim(line, F.lit(" \t\v\f\r")) != ""
    )
    tokenized_df = docs.select(*id_and_text(), F.col("lang").cast("string")).select(
        "doc_id",
        "lang",
        F.length("text").alias("n_chars"),
        _words("text").alias("words"),
        F.regexp_replace("text", _ORDINARY, "").alias("marked"),
        let(lines, lambda arr: F.size(arr) - F.size(F.array_distinct(arr))).alias(
            "n_dup_lines"
        ),
    )
    hashed_df = tokenized_df.withColumn(
        "hashes", F.transform("words", lambda word: F.xxhash64(word))
    )
    trigrams_df = hashed_df.withColumns(
        {
            "word_chars": F.length(F.concat_ws("", "words")).cast("long"),
            "windows": _windows_by_hash(F.col("hashes")),
        }
    )
    metrics_df = trigrams_df.select(
        "doc_id",
        "lang",
        F.size("words").cast("long").alias("n_words"),
        "word_chars",
        _count_characters(_SYMBOLS).cast("long").alias("n_symbols"),
        F.col("n_dup_lines").cast("long"),
        _count_words_in_repeats(F.col("words"), F.col("windows")).alias(
            "n_repeat_words"
        ),
        _char_class_frequencies().alias("class_shares"),
        _word_kind_frequencies().alias("kind_shares"),
        F.xxhash64("hashes").alias("fingerprint"),
        F.filter("words", is_candidate).alias("candidates"),
    )
    is_short = F.col("n_words") < rules.min_words
    is_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    return materialize(metrics_df).withColumn("base_failed", is_short | is_repetitive)


def _words(column: str) -> Column:
    """Split text on whitespace. Splitting on one character is cheaper than matching each word."""
    return F.array_remove(
        F.split(F.regexp_replace(column, r"[\x09-\x0D]", " "), " "), ""
    )


def _count_characters(char_class: str) -> Column:
    return F.length(F.regexp_replace("marked", f"[^{char_class}]+", ""))


def _char_class_frequencies() -> Column:
    """Return the fractions of whitespace, ordinary letters, each marked class and all the rest."""

    def to_frequencies(class_counts: Column) -> Column:
        ordinary_counts = F.array(
            F.expr("n_chars - word_chars"), F.expr("word_chars - length(marked)")
        )
        counts = F.concat(
            ordinary_counts,
            class_counts,
            F.array(F.length("marked") - total(class_counts)),
        )
        return F.transform(
            counts, lambda count: count / F.greatest("n_chars", F.lit(1))
        )

    return let(
        F.array(*(_count_characters(chars).cast("long") for chars in _MARKED_CLASSES)),
        to_frequencies,
    )


def _word_kind_frequencies() -> Column:
    """Return the fractions of words with and without letters."""

    def is_letterless(word: Column) -> Column:
        # Fast path: most words start with a-z, and two comparisons are cheaper than the regex.
        return ~((word >= "a") & (word < "{")) & word.rlike(_LETTERLESS_WORD)

    letterless_fraction = F.size(F.filter("words", is_letterless)) / F.greatest(
        F.size("words"), F.lit(1)
    )
    return let(letterless_fraction, lambda fraction: F.array(1 - fraction, fraction))


def _run_lengths(sorted_items: Column) -> Column:
    run_ends = F.transform(
        sorted_items,
        lambda item, i: F.when(~item.eqNullSafe(F.get(sorted_items, i + 1)), i),
    )
    return let(
        F.array_compact(run_ends),
        lambda ends: F.transform(
            ends, lambda end, i: end - F.nvl(F.get(ends, i - 1), F.lit(-1))
        ),
    )


def _windows_by_hash(hashes: Column) -> Column:
    """Encode word trigrams as sorted longs: hash in the high 32 bits, start index in the low 32."""

    def pack_key(start: Column) -> Column:
        first = F.shiftright(hashes[start], 32)
        second = F.shiftright(hashes[start + 1], 16)
        trigram_hash = first.bitwiseXOR(second).bitwiseXOR(hashes[start + 2])
        # Spark only uses a primitive (unboxed) sort when the array elements are non-nullable.
        return F.coalesce(F.shiftleft(trigram_hash, 32).bitwiseOR(start), F.lit(0))

    keys = F.transform(F.sequence(F.lit(0).cast("long"), F.size(hashes) - 3), pack_key)
    return F.when(F.size(hashes) >= 3, F.sort_array(keys)).otherwise(F.array())


def _count_words_in_repeats(words: Column, trigram_keys: Column) -> Column:
    """Count words in repeated trigrams. Text is built and compared only for duplicate hashes."""

    def find_duplicates(
        items: Column, is_equal: Callable[[Column, Column], Column]
    ) -> Column:
        def take_with_successors(indices: Column) -> Column:
            all_indices = F.array_union(indices, F.transform(indices, lambda i: i + 1))
            return F.transform(all_indices, lambda i: items[i])

        pair_indices = F.when(
            F.size(items) > 1, F.sequence(F.lit(0), F.size(items) - 2)
        )
        match_indices = F.filter(
            pair_indices.otherwise(F.array()),
            lambda i: is_equal(items[i], items[i + 1]),
        )
        return let(match_indices, take_with_successors)

    def build_trigram(start: Column) -> Column:
        text = F.concat_ws(" ", words[start], words[start + 1], words[start + 2])
        return F.struct(text.alias("text"), start.alias("start"))

    def count_covered_words(starts: Column) -> Column:
        lengths = F.transform(
            starts, lambda start, i: F.least(F.get(starts, i + 1) - start, F.lit(3))
        )
        return total(lengths)

    candidate_starts = F.transform(
        find_duplicates(
            trigram_keys, lambda a, b: F.shiftright(a.bitwiseXOR(b), 32) == 0
        ),
        lambda key: key.bitwiseAND(0x7FFFFFFF).cast("int"),
    )
    sorted_trigrams = F.sort_array(F.transform(candidate_starts, build_trigram))
    duplicates = let(
        sorted_trigrams,
        lambda trigrams: find_duplicates(trigrams, lambda a, b: a.text == b.text),
    )
    return let(F.sort_array(duplicates["start"]), count_covered_words)
