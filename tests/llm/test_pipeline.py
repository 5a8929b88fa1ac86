from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline
from gridpanel.llm import queries
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_prose
from tests.support import assert_rows, make_df


@pytest.mark.parametrize("broadcasts", [True, False])
def test_each_stage_receives_previous_stage_output(
    spark, tmp_path, monkeypatch, request, broadcasts
):
    if not broadcasts:
        request.getfixturevalue("as_on_a_cluster")
    clean_rows = [
        (i, generate_prose(i), "en", "large" if i % 5 else None) for i in range(40)
    ]
    rows = [
        *clean_rows,
        clean_rows[7],
        (40, generate_prose(40, 20_000), None, "large"),
        (50, generate_prose(1).replace(" ", "  "), "en", "large"),
        (51, generate_prose(2, 115), "en", "large"),
        (60, generate_prose(60).upper(), "en", "large"),
        (None, generate_prose(61), "en", "large"),
        *enumerate(EDGE_CASE_TEXTS, start=70),
    ]
    docs_df = documents(spark, rows)
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    stage_inputs = {}

    def spy_on_stage(name, stage):
        def run(spark, input_df, sf_dir):
            assert input_df.columns == docs_df.columns
            stage_inputs[name] = Counter(
                row.doc_id for row in input_df.select("doc_id").collect()
            )
            return stage(spark, input_df, sf_dir)

        return name, run

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [spy_on_stage(*s) for s in corpus_pipeline.STAGES]
    )
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert stage_inputs["exact_dedup"] == Counter([*range(41), 7, 50, 51])
    assert stage_inputs["jaccard_join"] == Counter({*range(41), 50, 51} - {1})
    assert stage_inputs["source_mixing"] == Counter({*range(41), 50} - {1})
    assert stage_inputs["packing"].keys() < stage_inputs["source_mixing"].keys()
    assert max(stage_inputs["packing"].values()) > 1
    assert (
        Counter(piece.doc_id for piece in pieces if piece.start == 0)
        == stage_inputs["packing"]
    )


@pytest.mark.parametrize(
    "stage", [corpus_pipeline.exact_dedup, corpus_pipeline.jaccard_join]
)
def test_dedup_keeps_distinct_text_sharing_an_id_with_a_duplicate(spark, stage):
    docs_df = documents(spark, [(1, "zzz"), (2, "zzz"), (2, "abc")])
    assert_rows(
        stage(spark, docs_df, "").select("doc_id", "text"), [(1, "zzz"), (2, "abc")]
    )


@pytest.mark.parametrize(
    "job",
    [
        corpus_pipeline.run,
        queries.exact_dedup,
        queries.quality_rules,
        queries.packing,
        queries.jaccard_join,
        queries.secret_scan,
        queries.source_mixing,
        queries.lm_scoring,
        queries.url_filter,
        queries.substring_dedup,
        queries.token_counts,
    ],
)
def test_empty_input_returns_no_rows(spark, tmp_path, job):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    make_df(spark, "page_id long, url string", []).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    assert job(spark, str(tmp_path)).collect() == []
