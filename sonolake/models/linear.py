"""Softmax regression on the 96 band levels. Model loading and inference run in the JVM."""

from __future__ import annotations

import json

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sonolake.functions.audio import band_levels
from sonolake.functions.mel import N_BANDS
from sonolake.functions.numbers import array_sum
from sonolake.functions.text import parse_json_strict, decode_utf8
from sonolake.models.classifier import Classifier
from sonolake.models.network import Network

# Entry i of ``bias`` and row i of ``weights`` correspond to class i.
MODEL_SCHEMA = (
    "struct<classes: array<bigint>, bias: array<double>, weights: array<array<double>>>"
)

_IS_USABLE_SQL = f"""complete AND size(value.classes) > 0
    AND size(array_distinct(array_compact(value.classes))) = size(value.classes)
    AND size(value.bias) = size(value.classes)
    AND size(value.weights) = size(value.classes)
    AND forall(value.weights, row -> size(row) = {N_BANDS})
    AND forall(value.bias || flatten(value.weights), number -> abs(number) < double('inf'))"""


def parse_models(model_files: DataFrame) -> DataFrame:
    """Parse each file into a ``model``, preserving class order, and flag whether it is ``usable``."""
    parsed = model_files.select(
        "*", parse_json_strict(decode_utf8("content"), MODEL_SCHEMA)
    )
    return parsed.selectExpr(
        "iteration_id", "value AS model", f"({_IS_USABLE_SQL}) IS TRUE AS usable"
    )


class LinearClassifier(Classifier):
    """Linear model with a bias and one weight per band level for each class, saved as JSON."""

    name = "linear"
    model_file = "weights.json"
    input_column = "levels"
    convolutions = ()
    shard_size = 1024
    batch_size = 32
    learning_rate = 0.3

    def features(self, audio: Column, seconds: float) -> dict[str, Column]:
        return {"levels": band_levels(audio, seconds)}

    def unpack(self, inputs: pa.Array) -> np.ndarray:
        return inputs.flatten().to_numpy().reshape(len(inputs), 1, N_BANDS)

    def encode(self, network: Network) -> bytes:
        bias, weights = network.as_linear()
        model = {"classes": network.classes, "bias": bias, "weights": weights}
        return json.dumps(model, default=np.ndarray.tolist, allow_nan=False).encode()

    def load(self, model_files: DataFrame) -> DataFrame:
        valid_models = parse_models(model_files).filter("usable")
        return valid_models.selectExpr(
            "iteration_id", "model.classes", "model", "xxhash64(model) AS model_hash"
        )

    def classify(self, df: DataFrame, models: DataFrame) -> DataFrame:
        logits = F.zip_with(
            "model.bias",
            "model.weights",
            lambda bias, weights: bias
            + array_sum(F.zip_with(weights, "levels", lambda w, x: w * x)),
        )
        return (
            df.join(models, "iteration_id")
            .withColumn("logits", logits)
            .withColumn(
                "odds", F.expr("transform(logits, x -> exp(x - array_max(logits)))")
            )
            .withColumn(
                "probabilities", F.transform("odds", lambda x: x / array_sum("odds"))
            )
            .drop("levels", "model", "logits", "odds")
        )
