"""Pipeline from raw documents to packed training sequences: quality and language filtering, deduplication, packing.

Each stage takes the session, the previous stage's output and the corpus directory. All but the last preserve their
input columns. The first stage drops rows with null or blank text; other nulls and extra columns pass through. The
third stage removes duplicate rows. Empty input produces empty output.
"""

from contextlib import ExitStack
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, struct, when

from tallyard.llm.corpus import is_held_out, read_table
from tallyard.llm.language import fit_language_models, identify_language
from tallyard.llm.packing import (
    SEQUENCE_TOKENS,
    assemble_sequences,
    split_into_pieces,
    pack_pieces,
    build_packing_plan,
)
from tallyard.llm.quality import fit_quality_model, score_quality
from tallyard.llm.resuming import ResumableRun
from tallyard.llm.simhash import drop_near_duplicates
from tallyard.llm.substring_dedup import remove_repeated_words
from tallyard.llm.tasks import eager_shuffle_cleanup, materialize_durably
from tallyard.sources.scratch import temporary_table


def _nest_document(docs: DataFrame) -> DataFrame:
    """Select the ID and text, nesting the rest in a ``document`` struct so that operators cannot overwrite it."""
    return docs.select(
        "doc_id", "text", struct("*").withField("text", lit("")).alias("document")
    )


def _unnest_document(nested_df: DataFrame) -> DataFrame:
    return nested_df.select(
        col("document").withField("text", col("text")).alias("document")
    ).select("document.*")


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a quality classifier and drop the documents it predicts to be low quality."""
    model = fit_quality_model(
        docs, read_table(spark, sf_dir, "labels").filter(~is_held_out())
    )
    return _unnest_document(
        score_quality(_nest_document(docs), model).filter("predicted = 1")
    )


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or match none of the corpus languages."""
    models = fit_language_models(docs.filter(~is_held_out()))
    return _unnest_document(
        identify_language(_nest_document(docs), models).filter("NOT rejected")
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate with SimHash, keeping the first document in each near-duplicate cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove spans of 20 or more words that occur earlier in the corpus, and update ``n_chars`` if present."""
    deduped_df = remove_repeated_words(_nest_document(docs), window=20)
    is_modified = col("n_removed") > 0
    deduped_df = deduped_df.withColumn(
        "text", when(is_modified, col("kept_text")).otherwise(col("text"))
    )
    if "n_chars" in docs.columns:
        n_chars = when(is_modified, length("text")).otherwise(col("document.n_chars"))
        deduped_df = deduped_df.withColumn(
            "document", col("document").withField("n_chars", n_chars)
        )
    return _unnest_document(deduped_df)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a 1,024-token sequence."""
    return build_packing_plan(docs)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_per_group),
    ("substring_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus. Each result is written as Parquet and deleted once the next one is written."""
    *cleaning_stages, (last_name, last_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    with eager_shuffle_cleanup(spark), ExitStack() as temp_tables:
        for name, stage in cleaning_stages:
            with temp_tables.pop_all():
                docs = temp_tables.enter_context(
                    temporary_table(stage(spark, docs, sf_dir), name)
                )
        return materialize_durably(last_stage(spark, docs, sf_dir), last_name)


def write_training_set(spark: SparkSession, sf_dir: str, output_dir: str) -> DataFrame:
    """Like ``run``, but checkpoint each stage in ``output_dir``, then write and return the token ``sequences``.

    An interrupted run resumes after its last completed stage. A directory created for different input is rejected.
    """
    docs = read_table(spark, sf_dir, "documents")
    resumable_run = ResumableRun(
        spark, output_dir, inputs=[docs, read_table(spark, sf_dir, "labels")]
    )
    for name, stage in STAGES[:-1]:
        docs = resumable_run.table(name, partial(stage, spark, docs, sf_dir))
    return resumable_run.table(
        "sequences",
        lambda: assemble_sequences(
            pack_pieces(split_into_pieces(docs), SEQUENCE_TOKENS)
        ),
    )
