from __future__ import annotations

import itertools
import math
import random
import re
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F

from gridpanel.llm import queries
from gridpanel.llm.quality import (
    QualityRules,
    jensen_shannon_distance,
    evaluate_quality,
    fit_references,
)
from tests.llm import brute_force
from tests.llm.support import (
    COMMON_WORDS,
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    read_sample_documents,
)
from tests.support import assert_rows, make_df


def test_sample_counts_are_exact_and_clean_documents_are_kept(spark, data_dir):
    rows = queries.quality_rules(spark, data_dir).collect()
    docs = read_sample_documents(data_dir)
    assert_rows(
        [row[:7] for row in rows],
        [(i, *brute_force.quality_counts(t)) for i, t in docs],
    )
    base_passed_pdf = pd.DataFrame(row.asDict() for row in rows if not row.base_failed)
    kept_by_quality = (
        base_passed_pdf.merge(pd.read_parquet(f"{data_dir}/labels.parquet"))
        .groupby("quality")
        .kept
    )
    assert kept_by_quality.mean()[1] > 0.995 and kept_by_quality.mean()[0] < 0.2
    assert not any(row.kept and row.base_failed for row in rows)


def test_filter_decisions_match_brute_force(spark, data_dir):
    docs_df = queries.read_documents(spark, data_dir)
    references, expected = fit_references(docs_df), []
    for doc_id, text, lang in docs_df.select("doc_id", "text", "lang").collect():
        is_known = lang is None or any(ref.lang == lang for ref in references)
        eligible_refs = (ref for ref in references if ref.vouches or ref.lang == lang)
        matches = (
            brute_force.fits_reference(text, ref, is_known) for ref in eligible_refs
        )
        expected.append(
            (doc_id, not brute_force.quality_counts(text)[-1] and any(matches))
        )
    assert_rows(
        queries.quality_rules(spark, data_dir).select("doc_id", "kept"), expected
    )


def test_keeps_clean_texts_with_light_markup(spark, data_dir):
    docs_df = queries.read_documents(spark, data_dir)
    clean_labels_df = spark.read.parquet(f"{data_dir}/labels.parquet").where(
        "quality = 1"
    )
    bold_expr = "transform(split(text, ' '), (word, i) -> IF(i % 30 = 0, '**' || word || '**', word))"
    marked_up_df = docs_df.join(clean_labels_df, "doc_id").withColumn(
        "text", F.array_join(F.expr(bold_expr), " ")
    )
    base_passed_df = evaluate_quality(
        marked_up_df, references=fit_references(docs_df)
    ).where("NOT base_failed")
    assert base_passed_df.selectExpr("avg(int(kept))").first()[0] >= 0.99


@pytest.mark.parametrize("glue", [" | ", " "], ids=["menus", "keywords"])
def test_junk_with_new_language_label_does_not_affect_other_documents(
    spark, data_dir, glue
):
    # The junk texts are synthetic.
    junk = (
        glue.join(word for word in generate_prose(n, 300).split() if len(word) > 5)
        for n in range(12)
    )
    docs_df = queries.read_documents(spark, data_dir).select("doc_id", "text", "lang")
    junk_df = documents(spark, [(None, text, "und") for text in junk]).select(
        docs_df.columns
    )
    result_df = (
        evaluate_quality(docs_df.union(junk_df))
        .where("doc_id IS NOT NULL")
        .select("doc_id", "kept")
    )
    assert_rows(result_df, evaluate_quality(docs_df).select("doc_id", "kept").collect())


def test_keeps_low_resource_non_latin_texts_and_breaks_ties_by_language_name(spark):
    def generate_japanese_text(seed):
        rng = random.Random(seed)
        return " ".join(
            "".join(rng.choices("日本語文字", k=3)) + "。。" for _ in range(90 + seed)
        )

    docs = [
        (i, generate_prose(i, 200), lang) for i in range(30) for lang in ("en", "en-GB")
    ]
    docs += [(100 + i, generate_japanese_text(i), "ja") for i in range(10)]
    result_df = evaluate_quality(
        documents(
            spark,
            [*docs, (-1, generate_japanese_text(99), "en"), (-2, generate_prose(99))],
        )
    )
    assert [row.doc_id for row in result_df.where("NOT kept").collect()] == [-1]
    assert result_df.where("doc_id = -2").first().reference_lang == "en"


def test_edge_case_counts_match_brute_force(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a a",
        "a b c x a b c y",
        "#a\n \n#a\n \n#a\r",
        generate_prose(1, 60_000),
    ]
    half_repeated, over_half_repeated = (
        " ".join([generate_prose(2, n), generate_prose(3, 50), generate_prose(2, n)])
        for n in (25, 26)
    )
    docs = [
        *enumerate([*texts, half_repeated, over_half_repeated]),
        (None, "no id"),
        (3, "one"),
    ]
    rows = evaluate_quality(documents(spark, docs), references=[]).collect()
    assert_rows(
        [row[:7] for row in rows],
        [(i, *brute_force.quality_counts(t)) for i, t in docs],
    )
    assert sorted(row.n_words for row in rows if row.kept) == [100, 60_000]


def test_documents_are_scored_against_nearest_language_reference(spark):
    trusted_docs = [
        (i, generate_prose(i, 200, lang), lang)
        for i in range(12)
        for lang in COMMON_WORDS
    ]
    references = fit_references(
        documents(spark, [*trusted_docs, *[(0, generate_prose(0).upper(), "en")] * 30])
    )
    rare_words = [word for word in generate_prose(50, 500).split() if len(word) > 5]
    cases = {
        (generate_prose(51), "en"): True,
        (generate_prose(52, lang="de"), "en"): True,
        (generate_prose(53), None): True,
        (" ".join(rare_words[:60]), "en"): True,
        (" ".join(rare_words), "language without a reference"): True,
        (" ".join(rare_words), "en"): False,
        (generate_prose(54).upper(), None): False,
        (generate_prose(55).replace(" ", " ## "), "en"): False,
    }
    docs_df = documents(spark, [(doc_id, *case) for doc_id, case in enumerate(cases)])
    rows = sorted(evaluate_quality(docs_df, references=references).collect())
    assert [row.kept for row in rows] == list(cases.values())
    assert [row.reference_lang for row in rows[:3]] == ["en", "de", "en"]


@pytest.mark.parametrize("kind", ["one long text", "copies", "short texts"])
def test_spam_does_not_affect_common_words_or_other_documents(spark, data_dir, kind):
    # The spam is synthetic. Only the short texts fail the base rules.
    tokens = [f"zq{letter}" for letter in "abcdefghijklmnopqrstuvwx"]
    rng = random.Random(1)
    spam = {
        "one long text": [
            " ".join(f"{rng.choice(tokens)} offer{n}" for n in range(60_000))
        ],
        "copies": [" ".join(tokens + rng.choices(tokens, k=60))] * 2000,
        "short texts": [" ".join(rng.sample(tokens, 24)) for _ in range(2000)],
    }[kind]
    docs_df = queries.read_documents(spark, data_dir).select("doc_id", "text", "lang")
    spam_df = documents(spark, [(None, text, "es") for text in spam]).select(
        docs_df.columns
    )
    baseline_refs = fit_references(docs_df)
    refs_with_spam = fit_references(docs_df.union(spam_df))
    assert [ref.words for ref in refs_with_spam] == [ref.words for ref in baseline_refs]
    expected = (
        evaluate_quality(docs_df, references=baseline_refs)
        .select("doc_id", "kept")
        .collect()
    )
    assert_rows(
        evaluate_quality(docs_df, references=refs_with_spam).select("doc_id", "kept"),
        expected,
    )


def short_words(first_letter, count):
    """Return synthetic four-letter words in alphabetical order."""
    suffixes = itertools.islice(
        itertools.product("abcdefghijklmnopqrstuvwxyz", repeat=3), count
    )
    return [first_letter + "".join(suffix) for suffix in suffixes]


def test_rare_words_are_not_shuffled_with_each_text(spark, monkeypatch):
    df_class, shuffled_dfs = type(spark.range(0)), []
    original_distinct = df_class.distinct
    monkeypatch.setattr(
        df_class,
        "distinct",
        lambda df: shuffled_dfs.append(df) or original_distinct(df),
    )
    rare_words = short_words("q", 12 * 500)
    docs = [
        (i, " ".join([generate_prose(i, 200), *rare_words[i::12]]), "en")
        for i in range(12)
    ]
    (reference,) = fit_references(documents(spark, docs), QualityRules(common_words=8))
    assert len(reference.words) == 8 and set(reference.words) < set(COMMON_WORDS["en"])
    assert shuffled_dfs and not any(
        "array<string>" in dict(df.dtypes).values() for df in shuffled_dfs
    )
    assert max(len(str(row)) for df in shuffled_dfs for row in df.collect()) < 1000


def test_common_words_are_exact_when_duplicates_skew_candidates(spark):
    # The spam is synthetic.
    prose = [generate_prose(i, 200) for i in range(12)]
    spam = " ".join(short_words("z", 200))
    texts_by_lang = {
        "usual": prose + prose[:3],
        "flooded by copies": prose + [spam] * 50,
        "tied with words left out": [f"{spam} {'X' * (i + 1)}" for i in range(12)],
        "few words": [" ".join(["of", *short_words("Q", 60 + i)]) for i in range(12)],
        "no words": [text.upper() for text in prose],
        "too few without copies": prose[:9] * 2,
        "too few": prose[:9],
        None: prose,
    }
    docs = [
        (1, text, lang)
        for lang in texts_by_lang
        for text in [*texts_by_lang[lang], None, "", "a b"]
    ]
    expected = {}
    for lang, texts in texts_by_lang.items():
        if lang and len(set(texts)) >= 10:
            doc_freq = Counter(
                word for text in set(texts) for word in set(text.split())
            )
            candidates = filter(re.compile("[a-zé]{1,5}").fullmatch, doc_freq)
            expected[lang] = sorted(
                sorted(candidates, key=lambda word: (-doc_freq[word], word))[:8]
            )
    rules = QualityRules(common_words=8, max_class_distance=1)
    references = fit_references(documents(spark, docs), rules)
    assert {ref.lang: ref.words for ref in references} == expected
    assert {ref.lang: ref.documents for ref in references}["usual"] == 12


def test_rejects_short_menus_and_keeps_short_prose(spark):
    references = fit_references(
        documents(spark, [(i, generate_prose(i, 200), "en") for i in range(12)])
    )
    # The menus are synthetic.
    rare_words = [word for word in generate_prose(50, 500).split() if len(word) > 5]
    cases = {
        " | ".join(rare_words[:30]): False,
        " | ".join(rare_words[:42]): False,
        " ".join(rare_words[:60]): True,
        generate_prose(51, 60): True,
        generate_prose(52, 60) + " for $5 & 10%": True,
    }
    docs_df = documents(
        spark, [(doc_id, text, "en") for doc_id, text in enumerate(cases)]
    )
    rows = sorted(evaluate_quality(docs_df, references=references).collect())
    assert not any(row.base_failed for row in rows)
    assert [row.kept for row in rows] == list(cases.values())


@pytest.mark.parametrize("usual_label", ["en", None])
def test_rejects_junk_when_label_has_no_reference(spark, usual_label):
    # The junk texts are synthetic.
    junk = [generate_prose(20).upper(), generate_prose(21).replace(" ", " ## ")]
    docs = [(i, generate_prose(i, 200), usual_label) for i in range(20)]
    docs += [
        (20, junk[0], "enn"),
        (21, junk[1], "xx"),
        (22, generate_prose(22, 200, "de"), "de"),
    ]
    rows = evaluate_quality(documents(spark, docs)).collect()
    assert sorted(row.doc_id for row in rows if not row.kept) == [20, 21]


def test_every_label_with_enough_documents_gets_a_reference(spark):
    docs_df = documents(
        spark, [(i, generate_prose(i, 60), f"label {i}") for i in range(1010)]
    )
    references = fit_references(docs_df, QualityRules(min_reference_documents=1))
    assert {ref.lang for ref in references if ref.words} == {
        f"label {i}" for i in range(1010)
    }


def test_jensen_shannon_distance_matches_known_values(spark):
    pairs = [
        ([0.3, 0.7], [0.3, 0.7]),
        ([1.0, 0.0], [0.0, 1.0]),
        ([0.5, 0.5, 0.0], [0.0, 0.5, 0.5]),
    ]
    pairs_df = make_df(spark, "p array<double>, q array<double>", pairs)
    distances_df = pairs_df.select(jensen_shannon_distance(F.col("p"), F.col("q")))
    assert_rows(distances_df, zip([0.0, 1.0, math.sqrt(0.5)]))
