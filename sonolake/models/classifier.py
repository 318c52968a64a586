"""Classifier interface used by the training and scoring jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from sonolake.models.network import Network


class Classifier(ABC):
    """Base class defining a model type's features, hyperparameters, serialization and inference.

    Attributes:
        name: Identifies the model type in the settings and names its training state directory.
        model_file: File name of the saved model in its iteration's directory.
        input_column: The column of ``features`` used as model input.
        convolutions: The layers before the softmax, in the format ``Network`` expects.
        shard_size: Examples each task trains on between rounds of weight averaging.
        batch_size: Examples per gradient descent step.
        learning_rate: Learning rate for the first half of the epochs; it then decays towards 0.
    """

    name: str
    model_file: str
    input_column: str
    convolutions: tuple[tuple[int, int, int], ...]
    shard_size: int
    batch_size: int
    learning_rate: float

    @abstractmethod
    def features(self, audio: Column, seconds: float) -> dict[str, Column]:
        """Return the feature columns for a clip or block, including its band ``levels``."""

    def kept_features(self, audio: Column, seconds: float) -> dict[str, Column]:
        """Return ``features`` in their most compact form, for storing and shuffling examples."""
        return self.features(audio, seconds)

    @abstractmethod
    def unpack(self, inputs: pa.Array) -> np.ndarray:
        """Convert the input column to decibels with shape ``(examples, time steps, bands)``."""

    @abstractmethod
    def encode(self, network: Network) -> bytes:
        """Serialize a trained network to the model file format."""

    @abstractmethod
    def load(self, model_files: DataFrame) -> DataFrame:
        """Load the valid model files as ``iteration_id``, ``classes`` and ``model``.

        An additional ``model_hash`` column distinguishes different models of the same iteration.
        """

    @abstractmethod
    def classify(self, df: DataFrame, models: DataFrame) -> DataFrame:
        """Score each row with its iteration's model; a null input gives null ``probabilities``.

        The input column is replaced by ``classes``, ``model_hash`` and ``probabilities``.
        """
