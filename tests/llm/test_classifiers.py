"""Tests for quality scoring and language identification on held-out documents."""

import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col, when

from tallyard.llm import jobs
from tallyard.llm.corpus import is_held_out, read_table
from tallyard.llm.kneser_ney import DISCOUNT, CharacterModel, extract_character_ngrams
from tallyard.llm.language import fit_language_models, identify_language
from tallyard.llm.quality import fit_quality_model, score_quality
from tallyard.llm.texts import Texts
from tests.llm.corpora import (
    create_df,
    edge_case_rows,
    generate_prose,
    add_conflicting_columns,
)
from tests.support import collect_rows

LABELS_SCHEMA = "doc_id long, quality int"
LANGUAGE_DOCUMENTS_SCHEMA = "doc_id long, text string, lang string"


def make_mixed_quality_rows() -> list[tuple[int, str]]:
    # Texts with odd-numbered IDs are deliberately corrupted.
    return [
        (
            n,
            (
                generate_prose(n, n).upper().replace(" ", "!! ")
                if n % 2
                else generate_prose(n, n)
            ),
        )
        for n in range(100, 160)
    ]


def make_multilingual_rows() -> list[tuple[int, str, str]]:
    return [
        (n, generate_prose(n, 80, language), language)
        for n, language in enumerate(["en", "de", "fr"] * 60, 100)
    ]


def test_quality_accuracy_on_held_out_labels(spark, medium_dir):
    labels = read_table(spark, medium_dir, "labels")
    rows = (
        jobs.quality_scores(spark, medium_dir).join(labels, "doc_id", "left").collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in rows
    )
    assert (
        np.mean(
            [
                row.predicted == row.quality
                for row in rows
                if row.held_out and row.quality is not None
            ]
        )
        > 0.97
    )


def test_reject_share_sets_threshold_quantile(spark, medium_dir):
    documents, labels = (
        read_table(spark, medium_dir, name) for name in ("documents", "labels")
    )
    scored = score_quality(
        documents,
        fit_quality_model(
            documents, labels, reject_share=0.4, max_examples_per_label=30
        ),
    )
    assert scored.agg(avg("predicted")).first()[0] == pytest.approx(0.6, abs=0.01)


def test_held_out_labels_do_not_leak_into_results(spark, small_dir, tmp_path):
    for table, column, wrong_label in (
        ("labels", "quality", 0),
        ("documents", "lang", "xx"),
    ):
        corrupted_label = when(is_held_out(), wrong_label).otherwise(col(column))
        df = read_table(spark, small_dir, table)
        df.withColumn(column, corrupted_label).write.parquet(
            f"{tmp_path}/{table}.parquet"
        )
    for job in (jobs.quality_scores, jobs.document_languages):
        assert sorted(job(spark, str(tmp_path)).collect()) == sorted(
            job(spark, small_dir).collect()
        )


def test_quality_scoring_handles_edge_case_rows_and_labels(spark):
    documents = add_conflicting_columns(
        create_df(spark, make_mixed_quality_rows() + edge_case_rows()), "score"
    )
    edge_case_labels = [
        (None, 1),
        (4, None),
        (5, 0),
        (5, 1),
        (6, 7),
        (1, 1),
        (999, 0),
        (100, 1),
    ]
    labels = add_conflicting_columns(
        create_df(
            spark,
            [(n, 1 - n % 2) for n in range(100, 140)] + edge_case_labels,
            LABELS_SCHEMA,
        )
    )
    scored = score_quality(documents, fit_quality_model(documents, labels)).collect()
    assert len(scored) == 72 and all(0 <= row.score <= 1 for row in scored)
    assert {row.score for row in scored if not (row.text or "").strip()} == {0}
    assert len({row.score for row in scored if row.doc_id in (4, 5)}) == 1
    assert all(row.predicted == 1 - row.doc_id % 2 for row in scored[:60])


def test_keeps_all_texts_with_words_when_a_label_class_is_missing(spark):
    documents = create_df(spark, [(1, "one"), (2, "TWO!!"), (3, None)])
    labels = create_df(spark, [(1, 0)], LABELS_SCHEMA)
    assert collect_rows(
        score_quality(documents, fit_quality_model(documents, labels)), "predicted"
    ) == [(1,), (1,), (0,)]
    assert (
        score_quality(
            documents.limit(0), fit_quality_model(documents.limit(0), labels.limit(0))
        ).count()
        == 0
    )


def test_ngrams_are_lowercase_letters_within_text_boundaries():
    ngrams, offsets = extract_character_ngrams(
        Texts.of(pa.array(["É, 1b", "42 !", None, "x"]))
    )
    decoded = [
        int(ngram).to_bytes(8).decode("utf-16-be").lstrip("\0") for ngram in ngrams
    ]
    assert (decoded, offsets.tolist()) == (
        [" é", " é ", " é b", "é b ", " x", " x "],
        [0, 4, 4, 4, 6],
    )


def test_probabilities_match_kneser_ney_recursion_and_sum_to_one():
    ngrams, counts = np.unique(
        extract_character_ngrams(Texts.of(pa.array([generate_prose(1, 200)])))[0],
        return_counts=True,
    )
    counts_by_order = {4: dict(zip(ngrams.tolist(), counts.tolist()))}
    for order in (3, 2, 1):
        counts_by_order[order] = Counter(
            ngram % 65536**order for ngram in counts_by_order[order + 1]
        )

    def compute_probability(ngram: int, order: int) -> float:
        if not order:
            return 1 / 65536
        ngram, lower_order_prob = ngram % 65536**order, compute_probability(
            ngram, order - 1
        )
        context_counts = [
            count
            for other, count in counts_by_order[order].items()
            if other >> 16 == ngram >> 16
        ]
        discounted_count = max(counts_by_order[order].get(ngram, 0) - DISCOUNT, 0)
        return (
            (discounted_count + DISCOUNT * len(context_counts) * lower_order_prob)
            / sum(context_counts)
            if context_counts
            else lower_order_prob
        )

    model, (held_out_ngrams, _) = CharacterModel(
        ngrams, counts
    ), extract_character_ngrams(Texts.of(pa.array([generate_prose(2, 9) + " qué"])))
    assert model.probabilities(held_out_ngrams) == pytest.approx(
        [compute_probability(ngram, 4) for ngram in held_out_ngrams.tolist()], rel=1e-5
    )
    for ngram in held_out_ngrams[[0, 9, -1]]:
        assert model.probabilities(
            ngram >> 16 << 16 | np.arange(65536, dtype=np.uint64)
        ).sum() == pytest.approx(1)


def test_language_accuracy_and_rejection_rate_on_held_out_documents(spark, medium_dir):
    predictions = jobs.document_languages(spark, medium_dir).join(
        read_table(spark, medium_dir, "documents"), "doc_id"
    )
    rows = predictions.filter("held_out").drop("text").collect()
    assert (
        np.mean([row.lang_pred == row.lang and not row.rejected for row in rows]) > 0.97
    )
    assert all(0 <= row.score <= 1 for row in rows)


def test_rejects_unknown_languages_and_handles_edge_case_rows(spark):
    unlabelled = [
        *edge_case_rows(),
        *enumerate(
            [
                generate_prose(1, 50, "el"),
                "12 + 3",
                "qqxk jjkx vvbk",
                generate_prose(2, 30, "de"),
            ],
            20,
        ),
    ]
    documents = add_conflicting_columns(
        create_df(
            spark,
            make_multilingual_rows() + unlabelled + [(24, None, "it")],
            LANGUAGE_DOCUMENTS_SCHEMA,
        ),
        "score",
    )
    rows = identify_language(documents, fit_language_models(documents)).collect()
    predictions = {row.doc_id: (row.lang_pred, row.rejected) for row in rows}
    assert {predictions[doc_id] for doc_id in (1, 2, 3, 21, 24)} == {("und", True)}
    assert [predictions[doc_id] for doc_id in (4, 10, 23)] == [
        ("en", False),
        ("en", False),
        ("de", False),
    ]
    assert all(
        predictions[doc_id][1] and predictions[doc_id][0] != "und"
        for doc_id in (20, 22)
    )
    assert (
        all(row.score < 0.5 for row in rows if row.rejected)
        and len(rows) == documents.count()
    )


def test_identifies_languages_with_small_ngram_limit(spark):
    documents = create_df(spark, make_multilingual_rows(), LANGUAGE_DOCUMENTS_SCHEMA)
    models = fit_language_models(documents, max_grams=900)
    assert identify_language(documents, models).filter("lang != lang_pred").isEmpty()


def test_accepts_texts_with_letters_when_training_set_is_empty(spark):
    documents = create_df(
        spark, [(1, "some words", None), (2, "", None)], LANGUAGE_DOCUMENTS_SCHEMA
    )
    models = fit_language_models(documents.limit(0))
    assert collect_rows(
        identify_language(documents, models), "lang_pred", "rejected"
    ) == [("und", False), ("und", True)]
    assert identify_language(documents.limit(0), models).count() == 0
