"""Language identification: predict the language whose character model has the lowest cross-entropy on a text.

N-gram counts for all labelled texts are aggregated in Spark. To calibrate the rejection thresholds, models are first
fitted with a tenth of the texts held out. Scoring the holdout set gives each model's cross-entropy distribution on
unseen in-language and out-of-language text.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    ceil,
    col,
    expr,
    lit,
    pmod,
    posexplode,
    when,
    xxhash64,
)

from tallyard.errors import SourceError
from tallyard.llm.arrays import segment_sums
from tallyard.llm.kneser_ney import (
    ORDER,
    CharacterModel,
    extract_character_ngrams,
    suffix_mask,
)
from tallyard.llm.tasks import (
    Batches,
    map_batches,
    broadcast_model,
    sanitize_utf8,
    with_arrow_columns,
)
from tallyard.llm.texts import Texts
from tallyard.sources.scratch import temporary_table

UNDETERMINED = "und"
MAX_LANGUAGES = 1000
CALIBRATION_ONE_IN = 10
MIN_MARGIN_BITS = 1.0

# Above 0.5 so that an even mix of two known languages is still accepted.
MAX_FOREIGN_FRACTION = 2 / 3

_BINS_PER_BIT = 16


@dataclass(frozen=True, eq=False)
class LanguageModels:
    """Per-language character models and their rejection thresholds (``limits``), in bits per character."""

    languages: list[str]
    models: list[CharacterModel]
    limits: np.ndarray

    def cross_entropies(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a (texts, languages) matrix of cross-entropies in bits per symbol, and each text's symbol count."""
        ngrams, offsets = extract_character_ngrams(Texts.of(texts))
        encoded = pa.array(ngrams).dictionary_encode()
        unique_ngrams = encoded.dictionary.to_numpy()
        indices = encoded.indices.to_numpy()
        lengths = np.diff(offsets)
        bits = np.empty((len(texts), len(self.models)))
        for model_idx, model in enumerate(self.models):
            bits[:, model_idx] = segment_sums(
                (-np.log2(model.probabilities(unique_ngrams)))[indices], offsets
            )
        return bits / np.maximum(lengths, 1)[:, None], lengths

    def identify(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Return the predicted language, confidence score and rejection flag for each text."""
        entropies, lengths = self.cross_entropies(texts)
        if not self.languages:
            return (
                pa.repeat(UNDETERMINED, len(texts)),
                np.zeros(len(texts)),
                lengths == 0,
            )
        best_idx = entropies.argmin(axis=1)
        min_entropy = entropies.min(axis=1)
        posterior = 1 / np.exp2(
            (min_entropy[:, None] - entropies) * lengths[:, None]
        ).sum(axis=1)
        margin = np.where(lengths > 0, self.limits[best_idx] - min_entropy, -np.inf)
        labels = pa.array([*self.languages, UNDETERMINED]).take(
            np.where(lengths > 0, best_idx, len(self.languages))
        )
        return labels, posterior * (0.5 + 0.5 * np.tanh(margin)), margin < 0


def fit_language_models(
    documents: DataFrame,
    false_reject_rate: float = 0.001,
    max_grams: int = 1 << 21,
    text_column: str = "text",
    language_column: str = "lang",
) -> LanguageModels:
    """Fit one model per language on all labelled rows. Rows with no label or no letters are ignored.

    The models are broadcast, so they are capped at ``max_grams`` n-grams, excluding unigrams: with L languages, an
    n-gram with a relative frequency below L / ``max_grams`` in its language backs off to the next lower order. A
    language's rejection threshold is the typical cross-entropy of text that is two thirds foreign, raised if needed so
    that at most ``false_reject_rate`` of in-language texts are rejected.
    """
    labelled_df = documents.filter(col(language_column).isNotNull()).select(
        col(language_column).cast("string").alias("language"),
        sanitize_utf8(text_column).alias("text"),
        (pmod(xxhash64(text_column), lit(CALIBRATION_ONE_IN)) == 0).alias("calibrates"),
    )
    ngram_counts_df = (
        map_batches(
            labelled_df,
            "language string, gram long, times long, calibrates boolean",
            _count_ngrams,
        )
        .groupBy("language", "gram")
        .agg(
            expr("sum(times) AS times"),
            expr("sum(IF(calibrates, 0, times)) AS trial_times"),
        )
    )
    with temporary_table(ngram_counts_df, "grams") as counts_df:
        languages, pruned_counts = _collect_bounded_counts(counts_df, max_grams)
    calibration_models, final_models = (
        _build_models(languages, pruned_counts, column)
        for column in ("trial_times", "times")
    )
    return replace(
        final_models,
        limits=_calibrate_thresholds(
            calibration_models, labelled_df.filter("calibrates"), false_reject_rate
        ),
    )


def identify_language(
    documents: DataFrame, models: LanguageModels, text_column: str = "text"
) -> DataFrame:
    """Append ``lang_pred``, ``score`` (0 to 1) and ``rejected`` columns without a shuffle.

    A text that exceeds the threshold of its best-matching language is rejected and scores below 0.5; ``lang_pred``
    still holds that language. Ties are broken by language name. Texts that are null or have no letters get ``und`` with
    score 0 and are rejected. If no models were fitted, all other texts also get ``und`` with score 0 but are not
    rejected.
    """
    broadcast_models = broadcast_model(documents.sparkSession, models)
    schema = "lang_pred string, score double, rejected boolean"
    return with_arrow_columns(
        documents,
        schema,
        lambda texts: broadcast_models.value.identify(texts),
        sanitize_utf8(text_column),
    )


def _count_ngrams(batches: Batches) -> Iterator[tuple]:
    for batch in batches:
        group_keys = (
            pa.table(batch)
            .group_by(["language", "calibrates"])
            .aggregate([])
            .to_pylist()
        )
        for language, is_holdout in (key.values() for key in group_keys):
            mask = pc.and_(
                pc.equal(batch["language"], language),
                pc.equal(batch["calibrates"], is_holdout),
            )
            ngrams, _ = extract_character_ngrams(Texts.of(batch["text"].filter(mask)))
            unique_ngrams, counts = (
                pa.array(ngrams.view(np.int64)).value_counts().flatten()
            )
            yield pa.repeat(language, len(counts)), unique_ngrams, counts, pa.repeat(
                is_holdout, len(counts)
            )


def _collect_bounded_counts(
    counts_df: DataFrame, max_grams: int
) -> tuple[list[str], pa.Table]:
    totals = dict(
        counts_df.groupBy("language").agg(F.sum("times")).take(MAX_LANGUAGES + 1)
    )
    if len(totals) > MAX_LANGUAGES:
        raise SourceError(
            f"the language column has more than {MAX_LANGUAGES} different values"
        )
    languages = sorted(totals)
    language_idx = (
        array_position(lit(languages).cast("array<string>"), col("language")).cast(
            "int"
        )
        - 1
    )
    min_counts = lit(
        [totals[language] * len(languages) / max_grams for language in languages]
    ).cast("array<double>")
    counts_df = counts_df.withColumn("language", language_idx)
    is_rare = col("times") < min_counts[col("language")]
    for length in range(ORDER - 1, 0, -1):
        ngram = col("gram").bitwiseAND(
            when(is_rare, int(suffix_mask(length))).otherwise(-1)
        )
        counts_df = (
            counts_df.groupBy("language", ngram)
            .sum("times", "trial_times")
            .toDF(*counts_df.columns)
        )
    return languages, counts_df.toArrow()


def _build_models(
    languages: list[str], ngram_counts: pa.Table, count_column: str
) -> LanguageModels:
    language_indices, ngrams, counts = (
        ngram_counts[name].to_numpy() for name in ("language", "gram", count_column)
    )
    masks = (
        (language_indices == language_idx) & (counts > 0)
        for language_idx in range(len(languages))
    )
    models = [
        CharacterModel(ngrams[mask].view(np.uint64), counts[mask]) for mask in masks
    ]
    return LanguageModels(languages, models, np.full(len(languages), np.inf))


def _calibrate_thresholds(
    models: LanguageModels, holdout_df: DataFrame, false_reject_rate: float
) -> np.ndarray:
    """Compute each language's rejection threshold. It stays infinite for languages with no holdout text."""
    broadcast_models = broadcast_model(holdout_df.sparkSession, models)

    def compute_entropies(texts: pa.Array) -> tuple:
        entropies, lengths = broadcast_models.value.cross_entropies(texts)
        return entropies.tolist(), lengths

    histogram = (
        with_arrow_columns(
            holdout_df,
            "entropies array<double>, symbols long",
            compute_entropies,
            col("text"),
        )
        .filter("symbols > 0")
        .select("language", posexplode("entropies").alias("model", "bits"))
        .groupBy(
            "model",
            (
                lit(models.languages).cast("array<string>")[col("model")]
                == col("language")
            ).alias("own"),
            (ceil(col("bits") * _BINS_PER_BIT) / _BINS_PER_BIT).alias("bits"),
        )
        .count()
        .toArrow()
    )
    model_indices, is_native, bits, text_counts = (
        column.to_numpy() for column in histogram.columns
    )

    def weighted_quantile(mask: np.ndarray, q: float) -> float:
        return (
            np.quantile(bits[mask], q, weights=text_counts[mask], method="inverted_cdf")
            if mask.any()
            else 0.0
        )

    thresholds = models.limits.copy()
    for model_idx in np.unique(model_indices[is_native]):
        native_mask = (model_indices == model_idx) & is_native
        foreign_mask = (model_indices == model_idx) & ~is_native
        median_bits = weighted_quantile(native_mask, 0.5)
        mixed_bits = median_bits + MAX_FOREIGN_FRACTION * (
            weighted_quantile(foreign_mask, 0.5) - median_bits
        )
        thresholds[model_idx] = max(
            mixed_bits,
            weighted_quantile(native_mask, 1 - false_reject_rate),
            median_bits + MIN_MARGIN_BITS,
        )
    return thresholds
