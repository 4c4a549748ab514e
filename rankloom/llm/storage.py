"""Save and load fitted classifiers, so that later batches of documents are all scored by the same model.

A classifier is stored as one table with a row per array, and its few other values go in the table's notes. Its size
depends on its settings, not on the corpus. Nothing is pickled, so loading never executes stored code.
"""

from dataclasses import asdict, astuple
from io import BytesIO

import numpy as np
import pandas as pd

from rankloom.llm.language_id import LanguageModel
from rankloom.llm.quality import Gaussian, QualityModel
from rankloom.llm.recurrent import AttentiveGru
from rankloom.llm.sampling import SampleLimit
from rankloom.llm.toxicity import PriorModel, ToxicityModel, ToxicitySettings
from rankloom.llm.word_features import FeatureSet
from rankloom.sources.store import VersionedTable
from rankloom.sources.tables import create_small_df

Classifier = LanguageModel | QualityModel | ToxicityModel | PriorModel

_CLASSIFIER_TYPE_KEY = "classifier"


def store_classifier(model: Classifier, table: VersionedTable) -> None:
    """Write the model as a new table version. If the write is interrupted, the previous version stays current."""
    metadata, arrays = _serialize_classifier(model)
    rows = [(name, _to_npy_bytes(array)) for name, array in arrays.items()]
    table.write(
        create_small_df(table.spark, rows, "name string, npy binary"), notes=metadata
    )


def load_classifier(table: VersionedTable) -> Classifier:
    """Load the latest model stored in the table. It produces exactly the same scores as the original."""
    metadata = table.notes()
    if _CLASSIFIER_TYPE_KEY not in metadata:
        raise ValueError(f"{table.path} holds no classifier")
    arrays = {
        name: np.load(BytesIO(npy), allow_pickle=False)
        for name, npy in table.read().collect()
    }
    return _deserialize_classifier(metadata, arrays)


def _to_npy_bytes(array: np.ndarray) -> bytes:
    buffer = BytesIO()
    np.save(buffer, array, allow_pickle=False)
    return buffer.getvalue()


def _serialize_classifier(model: Classifier) -> tuple[dict, dict[str, np.ndarray]]:
    match model:
        case LanguageModel(languages, idf, features, weights, temperature):
            metadata = {
                _CLASSIFIER_TYPE_KEY: "language",
                "languages": languages,
                "temperature": float(temperature),
            }
            return metadata, {"idf": idf, "features": features, "weights": weights}
        case QualityModel(poor, good):
            means, whitenings, log_scales = map(
                np.stack, zip(astuple(poor), astuple(good), strict=True)
            )
            return {_CLASSIFIER_TYPE_KEY: "quality"}, {
                "means": means,
                "whitenings": whitenings,
                "log_scales": log_scales,
            }
        case ToxicityModel(settings, features, embeddings, network):
            arrays = {
                "keys": features.keys.to_numpy(),
                "evidence": features.evidence,
                "embeddings": embeddings,
            }
            return {
                _CLASSIFIER_TYPE_KEY: "toxicity",
                "settings": asdict(settings),
            }, arrays | network._asdict()
        case PriorModel(probability):
            return {_CLASSIFIER_TYPE_KEY: "prior"}, {
                "probability": np.array(probability)
            }
    raise TypeError(f"a {type(model).__name__} is no classifier")


def _deserialize_classifier(
    metadata: dict, arrays: dict[str, np.ndarray]
) -> Classifier:
    match metadata[_CLASSIFIER_TYPE_KEY]:
        case "language":
            model_arrays = arrays["idf"], arrays["features"], arrays["weights"]
            return LanguageModel(
                tuple(metadata["languages"]), *model_arrays, metadata["temperature"]
            )
        case "quality":
            return QualityModel(
                *map(
                    Gaussian,
                    arrays["means"],
                    arrays["whitenings"],
                    arrays["log_scales"],
                )
            )
        case "toxicity":
            settings = ToxicitySettings(
                **metadata["settings"]
                | {"sample": SampleLimit(**metadata["settings"]["sample"])}
            )
            features = FeatureSet(pd.Index(arrays["keys"]), arrays["evidence"])
            network = AttentiveGru(*(arrays[name] for name in AttentiveGru._fields))
            return ToxicityModel(settings, features, arrays["embeddings"], network)
        case "prior":
            return PriorModel(float(arrays["probability"]))
    raise ValueError(f"unknown kind of classifier {metadata[_CLASSIFIER_TYPE_KEY]!r}")
