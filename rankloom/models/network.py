"""A dense scoring network, with serialization to and from a pair of tables."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rankloom.models.blocks import sigmoid
from rankloom.models.records import to_feature_matrix
from rankloom.operators.scaling import Scaling
from rankloom.operators.shaping import feature_vector
from rankloom.sources.tables import collect_with_limit, create_small_df

INPUTS_SCHEMA = "feature string, input_no int, fill_value double, cap_value double, center double, spread double"
UNITS_SCHEMA = "unit_id bigint, layer_no int, unit_no int, activation string, bias double, weights array<double>"

MAX_UNITS = 8_192

# Rows are scored in batches of exactly this size so that BLAS processes every row the same way. Equal inputs
# then get bit-identical scores, which preserves ties.
_SCORING_BATCH_ROWS = 768


class Activation(NamedTuple):
    """An activation function and its derivative, expressed in terms of the function's output."""

    apply: Callable[[np.ndarray], np.ndarray]
    slope: Callable[[np.ndarray], np.ndarray | float]


ACTIVATIONS = {
    "linear": Activation(lambda x: x, lambda y: 1.0),
    "relu": Activation(lambda x: np.maximum(x, 0), lambda y: y > 0),
    "sigmoid": Activation(sigmoid, lambda y: y * (1 - y)),
    "tanh": Activation(np.tanh, lambda y: 1 - y * y),
    "elu": Activation(
        lambda x: np.maximum(x, 0) + np.expm1(np.minimum(x, 0)),
        lambda y: np.minimum(y, 0) + 1,
    ),
    "softplus": Activation(lambda x: np.logaddexp(0, x), lambda y: -np.expm1(-y)),
}


def validate_activations(names: Sequence[str]) -> None:
    """Raise ValueError if any activation name is unsupported."""
    unknown = sorted(set(names) - set(ACTIVATIONS))
    if unknown:
        raise ValueError(
            f"unknown activations {unknown}; choose from {list(ACTIVATIONS)}"
        )


class Layer(NamedTuple):
    """A dense layer with ``weights`` of shape (inputs, units) and one activation per contiguous slice of units."""

    weights: np.ndarray
    bias: np.ndarray
    activations: Sequence[tuple[str, slice]]

    def apply(self, inputs: np.ndarray) -> np.ndarray:
        """Compute the layer's outputs for each input row."""
        outputs = inputs @ self.weights + self.bias
        for name, unit_slice in self.activations:
            outputs[:, unit_slice] = ACTIVATIONS[name].apply(outputs[:, unit_slice])
        return outputs


def forward(layers: Sequence[Layer], inputs: np.ndarray) -> list[np.ndarray]:
    """Run a forward pass and return the inputs followed by each layer's outputs."""
    activations = [inputs]
    for layer in layers:
        activations.append(layer.apply(activations[-1]))
    return activations


class InputPreprocessor(NamedTuple):
    """Converts raw features to network inputs by imputing nulls, capping, centering and scaling."""

    fill_value: np.ndarray
    cap_value: np.ndarray
    center: np.ndarray
    spread: np.ndarray

    def apply(self, features: np.ndarray) -> np.ndarray:
        """Return the network inputs for each row of features."""
        imputed = np.where(np.isnan(features), self.fill_value, features)
        return (np.minimum(imputed, self.cap_value) - self.center) / self.spread


def build_standardizing_preprocessor(scaling: Scaling) -> InputPreprocessor:
    """Build a preprocessor that standardizes features without capping and maps nulls to 0."""
    centers = np.array(scaling.centers)
    return InputPreprocessor(
        centers,
        np.full(len(centers), np.finfo(float).max),
        centers,
        np.array(scaling.spreads),
    )


@dataclass(frozen=True)
class Network:
    """A stack of dense layers ending in a single unit, whose raw output is the score."""

    feature_names: Sequence[str]
    inputs: InputPreprocessor
    layers: Sequence[Layer]

    def score(self, vector: Column | str | None = None) -> Column:
        """Score a feature vector in ``feature_names`` order. By default, it is assembled from those columns."""
        preprocessor = self.inputs
        layers = self.layers
        num_features = len(self.feature_names)

        @F.arrow_udf("double")
        def network_score(vectors: pa.Array) -> pa.Array:
            num_rows = len(vectors)
            padded = np.pad(
                preprocessor.apply(to_feature_matrix(vectors, num_features)),
                ((0, -num_rows % _SCORING_BATCH_ROWS), (0, 0)),
            )
            scores = [
                forward(layers, batch)[-1]
                for batch in padded.reshape(-1, _SCORING_BATCH_ROWS, num_features)
            ]
            return pa.array(np.ravel(scores)[:num_rows])

        return network_score(
            feature_vector(self.feature_names) if vector is None else vector
        )

    @classmethod
    def from_tables(cls, inputs_df: DataFrame, units_df: DataFrame) -> "Network":
        """Load a network from tables that follow ``INPUTS_SCHEMA`` and ``UNITS_SCHEMA``."""
        features = sorted(
            collect_with_limit(inputs_df, MAX_UNITS, "inputs"),
            key=itemgetter("input_no"),
        )
        units = sorted(
            collect_with_limit(units_df, MAX_UNITS, "units"),
            key=itemgetter("layer_no", "unit_no"),
        )
        validate_activations([unit["activation"] for unit in units])
        layers = [
            _build_layer(list(layer_units))
            for _, layer_units in groupby(units, itemgetter("layer_no"))
        ]
        layer_sizes = [len(features), *(len(layer.bias) for layer in layers)]
        if layer_sizes != [*(len(layer.weights) for layer in layers), 1]:
            raise ValueError(
                "each unit needs one weight per output of the layer before, and the last stands alone"
            )
        preprocessor = InputPreprocessor(
            *(
                np.array([feature[name] for feature in features])
                for name in InputPreprocessor._fields
            )
        )
        return cls([feature["feature"] for feature in features], preprocessor, layers)

    def to_tables(self, spark: SparkSession) -> tuple[DataFrame, DataFrame]:
        """Serialize the network to the inputs and units tables that ``from_tables`` accepts."""
        input_rows = list(
            zip(self.feature_names, range(len(self.feature_names)), *self.inputs)
        )
        unit_rows = []
        for layer_no, layer in enumerate(self.layers, start=1):
            for activation, unit_slice in layer.activations:
                for unit_no in range(len(layer.bias))[unit_slice]:
                    weights = layer.weights[:, unit_no].tolist()
                    unit_rows.append(
                        (
                            len(unit_rows) + 1,
                            layer_no,
                            unit_no,
                            activation,
                            layer.bias[unit_no],
                            weights,
                        )
                    )
        return create_small_df(spark, input_rows, INPUTS_SCHEMA), create_small_df(
            spark, unit_rows, UNITS_SCHEMA
        )


def _build_layer(units: list[dict]) -> Layer:
    activation_slices, start = [], 0
    for activation, group in groupby(units, itemgetter("activation")):
        end = start + len(list(group))
        activation_slices.append((activation, slice(start, end)))
        start = end
    weights = np.column_stack([unit["weights"] for unit in units])
    return Layer(weights, np.array([unit["bias"] for unit in units]), activation_slices)
