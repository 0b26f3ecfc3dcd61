"""Jobs that run each operator on a corpus directory, reporting counts and digests instead of large outputs.

Both classifiers hold out 25% of the ids from training, so their reports show performance on unseen documents.
Given a ``model_path``, they load the saved model and need no labels; if it does not exist yet, they fit and save it.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    col,
    lower,
    lpad,
    regexp_replace,
    sha2,
    size,
    trim,
)

from tallyard.llm.bpe import decode_tokens, encode_texts
from tallyard.llm.corpus import is_held_out, read_table
from tallyard.llm.language import LanguageModels, fit_language_models, identify_language
from tallyard.llm.license_templates import MENTION
from tallyard.llm.licenses import scan_licenses
from tallyard.llm.neighbours import nearest_neighbours
from tallyard.llm.packing import SEQUENCE_TOKENS, build_packing_plan
from tallyard.llm.quality import QualityModel, fit_quality_model, score_quality
from tallyard.llm.saved_models import load_or_fit_model
from tallyard.llm.simhash import near_duplicate_groups
from tallyard.llm.substring_dedup import remove_repeated_words
from tallyard.llm.suffix_dedup import remove_repeated_bytes


def embedding_neighbours(
    spark: SparkSession, data_dir: str, k: int = 20, query_every: int = 20
) -> DataFrame:
    """Find the ``k`` nearest neighbours of each embedding whose id is divisible by ``query_every``, except itself."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        embeddings, embeddings.filter(col("vec_id") % query_every == 0), k
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    encoded = encode_texts(
        read_table(spark, data_dir, "documents"), tokenizer_path, packed=True
    )
    return decode_tokens(
        encoded.select("doc_id", "n_tokens", "token_ids"), tokenizer_path
    ).select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded_text", 256).alias("decoded_sha256"),
    )


def packed_pieces(
    spark: SparkSession,
    data_dir: str,
    capacity: int = SEQUENCE_TOKENS,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Build the sequence packing plan for all documents."""
    return build_packing_plan(
        read_table(spark, data_dir, "documents"), capacity, tokenizer_path
    )


def repeated_bytes(
    spark: SparkSession, data_dir: str, min_length: int = 400
) -> DataFrame:
    """Report per-document statistics after removing all occurrences of duplicate byte strings, including the first."""
    return remove_repeated_bytes(
        read_table(spark, data_dir, "documents"), min_length, keep_first=False
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def quality_scores(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return each document's quality score and predicted label."""
    documents = read_table(spark, data_dir, "documents")

    def fit() -> QualityModel:
        return fit_quality_model(
            documents, read_table(spark, data_dir, "labels").filter(~is_held_out())
        )

    model = load_or_fit_model(spark, QualityModel, model_path, fit)
    return score_quality(documents, model).select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def simhash_groups(
    spark: SparkSession, data_dir: str, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return each document's hex-encoded SimHash and the minimum id in its near-duplicate group."""
    groups = near_duplicate_groups(
        read_table(spark, data_dir, "documents"), shingle_words, max_distance
    )
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def document_languages(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return each document's predicted language, confidence score and a rejection flag set if no language fits well."""
    documents = read_table(spark, data_dir, "documents")
    fit = partial(fit_language_models, documents.filter(~is_held_out()))
    predictions = identify_language(
        documents, load_or_fit_model(spark, LanguageModels, model_path, fit)
    )
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score", "rejected"
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licenses detected in each document. The ``base`` columns only cover mentions of a license by name."""
    scanned = scan_licenses(read_table(spark, data_dir, "documents"))
    mentions = F.filter("license_matches", lambda match: match["evidence"] == MENTION)
    return scanned.select(
        "doc_id",
        "n_words",
        size(mentions).cast("long").alias("n_base"),
        array_min(mentions["start"]).alias("first_word"),
        array_max(mentions["start"]).alias("last_word"),
        array_join(array_sort(array_distinct(mentions["label"])), ",").alias(
            "base_labels"
        ),
        array_join("licenses", ",").alias("labels"),
        "score",
    )


def repeated_words(spark: SparkSession, data_dir: str, window: int = 20) -> DataFrame:
    """Count each document's words removed as duplicates of earlier text, and hash the rest joined by single spaces."""
    normalized_text = trim(
        regexp_replace("kept_text", r"[\x09-\x0D][ \x09-\x0D]*| [ \x09-\x0D]+", " ")
    )
    deduplicated = remove_repeated_words(
        read_table(spark, data_dir, "documents"), window
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )
