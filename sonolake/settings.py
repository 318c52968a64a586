"""Settings that must be consistent across extraction, training, scoring and publishing."""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.sql import SparkSession

CONF_PREFIX = "spark.sonolake."


@dataclass(frozen=True)
class Settings:
    """Job settings. Each field can also be set in the Spark conf as ``spark.sonolake.<field>``.

    Attributes:
        clip_secs: Duration of a labelled clip and of each scoring block.
        threshold: Minimum probability for a detection, inclusive.
        classifier: Model type used for training and scoring: linear or convolutional.
        epochs: Number of passes over the training set.
        epochs_per_sync: Number of epochs after which the tasks' weights are averaged and saved.
        recordings_per_commit: Number of recordings a scoring run processes between commits.
        stream_batch_bytes: Input size of each streaming micro-batch.
        stream_interval_secs: Interval between micro-batches. If 0, the stream stops after
            processing all available data.
    """

    clip_secs: float = 4.0
    threshold: float = 0.5
    classifier: str = "linear"
    epochs: int = 80
    epochs_per_sync: int = 10
    recordings_per_commit: int = 100_000
    stream_batch_bytes: int = 64 << 30
    stream_interval_secs: int = 0

    def __post_init__(self) -> None:
        count_fields = (
            "epochs",
            "epochs_per_sync",
            "recordings_per_commit",
            "stream_batch_bytes",
        )
        for name in ("clip_secs", *count_fields):
            if not getattr(self, name) > 0:
                raise ValueError(f"{name} must be above 0, not {getattr(self, name)}")
        if self.classifier not in ("linear", "convolutional"):
            raise ValueError(
                f"classifier must be linear or convolutional, not {self.classifier}"
            )

    @classmethod
    def from_conf(cls, spark: SparkSession) -> Settings:
        """Load settings from the Spark conf, using defaults for unset or empty values."""
        overrides = {
            field.name: type(field.default)(raw_value)
            for field in fields(cls)
            if (raw_value := spark.conf.get(CONF_PREFIX + field.name, None))
        }
        return cls(**overrides)
