"""Save and load fitted classifiers as JSON, for reuse on unlabelled corpora and streams.

Model files contain only names and numbers, so loading one executes no code. Any file system that Spark can access
is supported.
"""

import json
from collections.abc import Callable
from dataclasses import asdict
from typing import TypeVar

import numpy as np
from pyspark.sql import SparkSession

from tallyard.errors import SourceError
from tallyard.llm.kneser_ney import DISCOUNT, ORDER, SYMBOL_BITS, CharacterModel
from tallyard.llm.language import LanguageModels
from tallyard.llm.quality import BYTE_CLASSES, WORD_FEATURES, QualityModel
from tallyard.sources import files

Model = TypeVar("Model", QualityModel, LanguageModels)

# Expected parameter layout for each model type. A file with a different layout would be misinterpreted.
_LAYOUTS = {
    QualityModel: {"features": [*BYTE_CLASSES, *WORD_FEATURES]},
    LanguageModels: {"order": ORDER, "symbol_bits": SYMBOL_BITS, "discount": DISCOUNT},
}


def save_model(
    spark: SparkSession, model: QualityModel | LanguageModels, path: str
) -> None:
    """Write a model to a new file atomically. Fail without overwriting if the file already exists."""
    if isinstance(model, QualityModel):
        fields = asdict(model)
    else:
        ngram_counts = [
            {"grams": char_model.grams, "counts": char_model.counts}
            for char_model in model.models
        ]
        fields = {
            "languages": model.languages,
            "models": ngram_counts,
            "limits": model.limits,
        }
    files.create_text(
        spark,
        path,
        json.dumps(
            {"layout": _LAYOUTS[type(model)], **fields}, default=np.ndarray.tolist
        ),
    )


def load_model(spark: SparkSession, model_type: type[Model], path: str) -> Model:
    """Load a saved model, which reproduces the original scores exactly.

    Raises ``SourceError`` if the file has a different model type or feature layout.
    """
    fields = json.loads(files.read_text(spark, path))
    if fields.pop("layout", None) != _LAYOUTS[model_type]:
        raise SourceError(
            f"{path} holds no {model_type.__name__} that this version can use"
        )
    if model_type is QualityModel:
        return QualityModel(
            **fields
            | {name: np.array(fields[name]) for name in ("centre", "scale", "weights")}
        )
    models = [
        CharacterModel(np.array(entry["grams"], np.uint64), np.array(entry["counts"]))
        for entry in fields["models"]
    ]
    return LanguageModels(fields["languages"], models, np.array(fields["limits"]))


def load_or_fit_model(
    spark: SparkSession,
    model_type: type[Model],
    path: str | None,
    fit: Callable[[], Model],
) -> Model:
    """Load the model at ``path``, fitting and saving it first if missing. If ``path`` is None, fit without saving."""
    if path is None:
        return fit()
    if not files.exists(spark, path):
        save_model(spark, fit(), path)
    return load_model(spark, model_type, path)
