"""Tests for the corpus queries and pipeline against warehouse tables."""

from __future__ import annotations

import hashlib
import re
import zlib

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from clickcast.llm import queries
from clickcast.llm.__main__ import main
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_by_doc_id,
    generate_prose,
    table,
    split_words,
)
from tests.llm.test_bpe import LIBRARY, expected
from tests.llm.test_jaccard_join import brute_force_clusters
from tests.llm.test_kneser_ney import ReferenceModel
from tests.llm.test_quality_rules import expected_base_metrics, extract_metrics

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def column(folder: str, table_name: str, column_name: str) -> dict:
    arrow_table = pq.read_table(f"{folder}/{table_name}.parquet")
    return dict(zip(arrow_table[0].to_pylist(), arrow_table[column_name].to_pylist()))


def fold(doc_id: int, n_folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % n_folds


def windows(words: list[str], size: int) -> set[tuple]:
    return set(zip(*(words[k:] for k in range(size))))


@pytest.fixture(scope="module")
def texts(small_folder) -> dict:
    return column(small_folder, "documents", "text")


@pytest.mark.parametrize(
    ("query", "sql", "name"),
    [
        (queries.archived_pages, queries.ARCHIVED_PAGES_SQL, "pages"),
        (queries.deduplicated_lines, queries.DEDUPLICATED_LINES_SQL, "documents"),
    ],
    ids=["pages", "lines"],
)
def test_results_match_reference_sql(spark, medium_folder, query, sql, name):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{medium_folder}/{name}.parquet").create_view(name)
        reference = conn.sql(sql)
        actual_df = query(spark, medium_folder)
        assert actual_df.columns == reference.columns
        assert sorted(map(tuple, actual_df.collect())) == sorted(reference.fetchall())


@pytest.mark.parametrize("query", [queries.quality_verdicts, queries.benchmark_leaks])
def test_plan_has_no_python_udfs_or_cross_joins(spark, small_folder, query, capsys):
    query(spark, small_folder).explain()
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", capsys.readouterr().out
    )


def test_token_digests(spark, small_folder, texts):
    for doc_id, row in collect_by_doc_id(
        queries.bpe_round_trip(spark, small_folder)
    ).items():
        token_ids = np.array(expected(texts[doc_id]), "<u4")
        digests = [
            hashlib.sha256(data).hexdigest()
            for data in (token_ids, texts[doc_id].encode())
        ]
        assert row == (doc_id, len(token_ids), *digests)


def test_quality_rules_keep_only_high_quality_documents(spark, medium_folder):
    actual = collect_by_doc_id(queries.quality_verdicts(spark, medium_folder))
    for doc_id, text in column(medium_folder, "documents", "text").items():
        assert extract_metrics(actual[doc_id]) == expected_base_metrics(text)
    for doc_id, quality in column(medium_folder, "labels", "quality").items():
        assert actual[doc_id].kept == (quality == 1 and not actual[doc_id].base_failed)


def test_flags_documents_sharing_an_8gram_with_benchmark(spark, medium_folder):
    def extract_ngrams(text: str) -> set[tuple]:
        return windows(re.findall(r"\w+", text.lower()), 8)

    benchmark_ngrams = set().union(
        *map(extract_ngrams, column(medium_folder, "benchmark", "text").values())
    )
    texts = column(medium_folder, "documents", "text")
    actual = collect_by_doc_id(
        queries.benchmark_leaks(spark, medium_folder).where("contaminated")
    )
    assert actual and set(actual) == {
        k for k, text in texts.items() if extract_ngrams(text) & benchmark_ngrams
    }


def test_detects_long_repeats_and_preserves_documents_without_repeats(
    spark, small_folder, texts
):
    actual = collect_by_doc_id(queries.repeated_passages(spark, small_folder))
    seen_50grams = set()
    seen_20grams = set()
    for doc_id, text in sorted(texts.items()):
        words = split_words(text)
        if windows(words, 50) & seen_50grams:
            assert actual[doc_id].has_repeats
        if len(windows(words, 20) - seen_20grams) == max(len(words) - 19, 0):
            assert actual[doc_id].text == text
        seen_50grams |= windows(words, 50)
        seen_20grams |= windows(words, 20)


def test_quality_classifier_held_out_accuracy(spark, medium_folder):
    actual = collect_by_doc_id(queries.quality_scores(spark, medium_folder))
    assert all(row.held_out == (fold(k, 3) == 1) for k, row in actual.items())
    labels = column(medium_folder, "labels", "quality")
    is_correct = [
        actual[k].predicted == label
        for k, label in labels.items()
        if actual[k].held_out
    ]
    assert np.mean(is_correct) >= 0.97


def test_language_classifier_held_out_accuracy(spark, medium_folder):
    actual = collect_by_doc_id(
        queries.predicted_languages(spark, medium_folder).where("held_out")
    )
    languages = column(medium_folder, "documents", "lang")
    assert set(actual) == {k for k in languages if fold(k, 5) == 0}
    assert np.mean([row.lang_pred == languages[k] for k, row in actual.items()]) >= 0.97


def test_language_model_scores(spark, small_folder, texts):
    reference = ReferenceModel(
        [text for k, text in texts.items() if fold(k, 7) != 2], 3
    )
    for k, row in collect_by_doc_id(
        queries.language_model_scores(spark, small_folder)
    ).items():
        assert (row.held_out, row.train_tokens) == (
            fold(k, 7) == 2,
            reference.words.total(),
        )
        scores = row.n_tokens, row.n_known, row.base_score, row.score
        assert scores == pytest.approx(reference.scores(texts[k]))


def test_near_duplicates(spark, small_folder, texts):
    actual = queries.near_duplicate_components(spark, small_folder).collect()
    assert set(map(tuple, actual)) == brute_force_clusters(texts.items())


def test_pipeline_removes_low_quality_duplicate_and_contaminated_text(
    spark, small_folder, texts
):
    rows = corpus_pipeline.run(spark, small_folder).collect()
    decoded = {
        row.doc_id: LIBRARY.decode(np.frombuffer(row.tokens, "<u4").tolist())
        for row in rows
    }
    assert len(rows) == len(decoded) > 0.6 * len(texts)
    labels = column(small_folder, "labels", "quality")
    assert all(labels.get(k, 1) for k in decoded)
    assert not any(n_links for *_, n_links in brute_force_clusters(decoded.items()))
    benchmark_items = column(small_folder, "benchmark", "text").values()
    assert not any(
        item in text for item in benchmark_items for text in decoded.values()
    )


@pytest.mark.parametrize(
    ("stage", "n_kept"),
    list(zip(dict(corpus_pipeline.STAGES).values(), [5, 11, 9, 11, 11])),
)
def test_stages_handle_edge_case_rows_and_empty_input(
    spark, small_folder, stage, n_kept
):
    rows = [
        *EDGE_CASE_ROWS,
        (1, generate_prose(40, 1)),
        (1, generate_prose(40, 1)),
        (None, generate_prose(40, 2)),
    ]
    docs_df = table(spark, [(*row, None, None, None) for row in rows], DOCUMENTS_SCHEMA)
    result_df = stage(spark, docs_df, small_folder)
    assert len(result_df.collect()) == n_kept
    if stage is not corpus_pipeline.tokenization:
        assert (
            result_df.dtypes
            == queries.read_table(spark, small_folder, "documents").dtypes
        )
    assert (
        stage(spark, table(spark, [], DOCUMENTS_SCHEMA), small_folder).collect() == []
    )


def test_cli_writes_query_result(spark, small_folder, texts, tmp_path):
    main(["quality_verdicts", small_folder, str(tmp_path / "verdicts")])
    assert pq.read_table(tmp_path / "verdicts").num_rows == len(texts)


@pytest.mark.parametrize(
    "query",
    [
        queries.bpe_round_trip,
        queries.repeated_passages,
        queries.quality_scores,
        queries.language_model_scores,
        queries.predicted_languages,
        queries.near_duplicate_components,
    ],
)
def test_handles_corpus_of_null_and_blank_documents(spark, tmp_path, query):
    rows = [
        (k, text, "en", None, None) for k, text in enumerate([None, "", " \n", None])
    ]
    table(spark, rows, DOCUMENTS_SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    labels_df = table(spark, [(k, k % 2) for k in range(4)], "doc_id long, quality int")
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    assert sorted(row.doc_id for row in query(spark, tmp_path).collect()) == [
        0,
        1,
        2,
        3,
    ]
