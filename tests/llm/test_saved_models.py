"""Saved classifiers score later tables and streams as the fitted ones do."""

import pytest

from tallyard.errors import SourceError, WriteRefused
from tallyard.llm import jobs
from tallyard.llm.corpus import read_table
from tallyard.llm.language import LanguageModels, fit_language_models, identify_language
from tallyard.llm.quality import QualityModel, score_quality
from tallyard.llm.saved_models import load_model, save_model
from tests.llm.corpora import create_df, edge_case_rows, generate_prose
from tests.support import assert_same_rows, collect_rows

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    """A labelled corpus, the same texts without any labels, and both models."""
    folder = tmp_path_factory.mktemp("models")
    clean = [
        (n, generate_prose(n, 80, language), language)
        for n, language in enumerate(["en", "el"] * 40, 100)
    ]
    # These texts are deliberately corrupted.
    junk = [
        (n, generate_prose(n, 80).upper().replace(" ", "!! "), "en")
        for n in range(300, 320)
    ]
    documents = create_df(
        spark,
        [*clean, *junk, *((*row, None) for row in edge_case_rows())],
        DOCUMENTS_SCHEMA,
    )
    labels = [(row[0], int(row in clean)) for row in clean + junk]
    documents.write.parquet(f"{folder}/labelled/documents.parquet")
    create_df(spark, labels, "doc_id long, quality int").write.parquet(
        f"{folder}/labelled/labels.parquet"
    )
    documents.drop("lang").write.parquet(f"{folder}/unlabelled/documents.parquet")
    for job in (jobs.quality_scores, jobs.document_languages):
        job(spark, f"{folder}/labelled", f"{folder}/{job.__name__}.json")
    return str(folder)


@pytest.mark.parametrize("job", [jobs.quality_scores, jobs.document_languages])
def test_a_saved_model_gives_the_same_scores_without_labels(spark, folder, job):
    saved = job(spark, f"{folder}/unlabelled", f"{folder}/{job.__name__}.json")
    assert_same_rows(saved.collect(), job(spark, f"{folder}/labelled").collect())


def test_saved_models_filter_a_stream(spark, folder, tmp_path):
    quality = load_model(spark, QualityModel, f"{folder}/quality_scores.json")
    languages = load_model(spark, LanguageModels, f"{folder}/document_languages.json")

    def good_greek(documents):
        good = score_quality(documents, quality).filter("predicted = 1")
        return identify_language(good, languages).filter(
            "lang_pred = 'el' AND NOT rejected"
        )

    schema = read_table(spark, f"{folder}/unlabelled", "documents").schema
    arriving = spark.readStream.schema(schema).parquet(
        f"{folder}/unlabelled/documents.parquet"
    )
    writer = good_greek(arriving).writeStream.trigger(availableNow=True)
    assert writer.start(
        f"{tmp_path}/kept", checkpointLocation=f"{tmp_path}/progress"
    ).awaitTermination(300)
    assert sorted(collect_rows(spark.read.parquet(f"{tmp_path}/kept"), "doc_id")) == [
        (n,) for n in range(101, 180, 2)
    ]


def test_a_file_is_neither_overwritten_nor_read_as_another_kind(spark, folder):
    path = f"{folder}/quality_scores.json"
    with pytest.raises(WriteRefused):
        save_model(spark, load_model(spark, QualityModel, path), path)
    with pytest.raises(SourceError, match="holds no LanguageModels"):
        load_model(spark, LanguageModels, path)


def test_models_of_no_language_can_be_saved_too(spark, tmp_path):
    save_model(
        spark,
        fit_language_models(create_df(spark, [], DOCUMENTS_SCHEMA)),
        f"{tmp_path}/none.json",
    )
    models = load_model(spark, LanguageModels, f"{tmp_path}/none.json")
    assert collect_rows(
        identify_language(create_df(spark, [(1, "word")]), models),
        "lang_pred",
        "rejected",
    ) == [("und", False)]
