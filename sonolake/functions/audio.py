"""Column functions for audio clips and blocks a few seconds long.

Audio columns have the type ``schemas.AUDIO_SCHEMA``. All functions return null for null input.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from sonolake.functions import mel, packing, resampling, signals
from sonolake.functions.signals import MODEL_SAMPLE_RATE, Audio
from sonolake.functions.udfs import stacked_udf
from sonolake.runtime import ship_package
from sonolake.schemas import AUDIO_SCHEMA

# Signals at the model sample rate are large, so cap the size of batches returned to Spark.
_SIGNALS_PER_BATCH = 16


def seconds_to_frames(seconds: float, sample_rate: Column) -> Column:
    """Convert a duration to a frame count, rounded down with a minimum of one."""
    return F.greatest(F.floor(sample_rate * float(seconds)), F.lit(1))


def slice_frames(audio: Column, start: Column, length: Column) -> Column:
    """Slice ``length`` frames from frame ``start``, in the JVM and without decoding."""
    frame_bytes = audio["channels"] * audio["bits"] / 8
    position = (start * frame_bytes + 1).cast("int")
    n_bytes = (length * frame_bytes).cast("int")
    return audio.withField("pcm", F.substr(audio["pcm"], position, n_bytes))


def samples(audio: Column | str) -> Column:
    """Decode audio to channel-interleaved samples in [-1, 1]."""

    def decode_samples(stack: Audio) -> dict:
        return {"samples": _interleave_channels(stack)}

    return stacked_udf(decode_samples, "samples array<double>")(audio)["samples"]


def floats(packed: Column | str) -> Column:
    """Unpack resampled audio or a spectrogram (compressed or little-endian floats) to an array."""

    def to_list_array(values: pa.Array) -> pa.Array:
        rows = [packing.unpack(value or b"") for value in values.to_pylist()]
        offsets = np.cumsum([0, *map(len, rows)])
        flat_values = np.concatenate([np.empty(0, np.float32), *rows])
        return pa.ListArray.from_arrays(offsets, flat_values, mask=values.is_null())

    def unpack_floats(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start in range(0, len(batch), _SIGNALS_PER_BATCH):
                yield to_list_array(batch.slice(start, _SIGNALS_PER_BATCH))

    ship_package(SparkSession.active())
    return F.arrow_udf(unpack_floats, "array<float>")(packed)


def compute_loudness(audio: Column | str) -> Column:
    """Return ``rms`` across all channels (0 if empty) and ``first_sample`` (null if empty)."""

    def measure_loudness(stack: Audio) -> dict:
        return _compute_loudness(_interleave_channels(stack))

    return stacked_udf(measure_loudness, "rms double, first_sample double")(audio)


def rms(audio: Column | str) -> Column:
    """Compute the root mean square across all channels, or 0 for empty audio."""
    return compute_loudness(audio)["rms"]


def mono(audio: Column | str, seconds: float | None = None) -> Column:
    """Average the channels to mono and return ``audio``, ``rms``, ``peak`` and ``first_sample``.

    If ``seconds`` is set, the signal is truncated or zero-padded at the end to that duration.
    """

    def mix_to_mono(stack: Audio) -> dict:
        signal = signals.mono(stack, seconds)
        return {
            "audio": signals.from_mono(signal, stack["sample_rate"]),
            "peak": np.abs(signal).max(axis=1, initial=0.0),
            **_compute_loudness(signal),
        }

    schema = f"audio {AUDIO_SCHEMA}, rms double, peak double, first_sample double"
    return stacked_udf(mix_to_mono, schema)(audio)


def resample_audio(audio: Column | str) -> Column:
    """Resample to 24,000 Hz mono, returning packed ``samples``, their count ``n_out`` and metrics.

    ``band_rms`` is the RMS below 0.4 times the lower sample rate, which resampling must preserve.
    ``image_share`` is the fraction of energy above 0.6 times the source rate, where resampling must
    not add any. Both are null for audio shorter than one second. Use ``floats`` to unpack the
    samples.
    """

    def resample(stack: Audio) -> dict:
        rate = stack["sample_rate"]
        source = signals.mono(stack)
        n_in = source.shape[1]
        signal = resampling.to_model_rate(source, rate)
        packed = np.array(
            [packing.pack(row, rate / MODEL_SAMPLE_RATE) for row in signal], object
        )
        result = {"n_out": signal.shape[1], "samples": packed}
        if n_in >= rate:
            power = resampling.component_power(signal, 3 * n_in // 5 + 1)
            in_band = power[
                :, : math.ceil(2 * n_in * min(rate, MODEL_SAMPLE_RATE) / (5 * rate))
            ]
            total_power = signals.rms(signal) ** 2
            image_power = np.maximum(total_power - power.sum(axis=1), 0)
            result["band_rms"] = np.sqrt(in_band.sum(axis=1))
            result["image_share"] = image_power / np.where(
                total_power > 0, total_power, 1
            )
        return result

    schema = "n_out bigint, band_rms double, image_share double, samples binary"
    return stacked_udf(resample, schema, rows_per_result=_SIGNALS_PER_BATCH)(audio)


def mel_spectrogram(audio: Column | str, seconds: float) -> Column:
    """Compute the packed, band-major ``spectrogram`` in dB, with its ``mean_db`` and ``max_db``.

    The audio is first downmixed to mono and padded or truncated to ``seconds``. Four seconds
    produce 96 bands by 184 time steps.
    """

    def mel_bands(stack: Audio) -> dict:
        power = mel.mel_power(stack, seconds)
        return {
            "mean_db": mel.power_to_db(power.mean(axis=1)),
            "max_db": mel.power_to_db(power.max(axis=1)),
            "spectrogram": mel.power_to_spectrogram(power),
        }

    schema = "mean_db array<double>, max_db array<double>, spectrogram binary"
    return stacked_udf(mel_bands, schema, rows_per_result=128)(audio)


def band_levels(audio: Column | str, seconds: float) -> Column:
    """Compute the 96 mel band levels in dB used as model features in both training and scoring."""

    def mel_band_levels(stack: Audio) -> dict:
        return {"levels": mel.band_levels(stack, seconds)}

    return stacked_udf(mel_band_levels, "levels array<double>")(audio)["levels"]


def levels_and_spectrogram(
    audio: Column | str, seconds: float, min_bytes: int
) -> Column:
    """Compute band ``levels``, plus a packed ``spectrogram`` for audio of ``min_bytes`` or more."""

    def mel_levels_and_bands(stack: Audio) -> dict:
        if stack["pcm"].shape[1] < min_bytes:
            return {"levels": mel.band_levels(stack, seconds)}
        power = mel.mel_power(stack, seconds)
        return {
            "levels": mel.power_to_db(power.mean(axis=1)),
            "spectrogram": mel.power_to_spectrogram(power),
        }

    schema = "levels array<double>, spectrogram binary"
    return stacked_udf(mel_levels_and_bands, schema, rows_per_result=128)(audio)


def _interleave_channels(stack: Audio) -> np.ndarray:
    frames = signals.decode(stack)
    return frames.reshape(len(frames), frames[0].size)


def _compute_loudness(signal: np.ndarray) -> dict:
    return {
        "rms": signals.rms(signal),
        "first_sample": signal[:, 0] if signal.size else None,
    }
