"""Executor-side signal processing for short audio clips: decoding, levels and resampling.

Functions accept a single clip or equal-length clips stacked along the first axis.
"""

from __future__ import annotations

from typing import TypedDict

import numpy as np

# Sample rate of model input audio, in Hz.
MODEL_SAMPLE_RATE = 24_000


class Audio(TypedDict):
    """An audio column value: format fields and interleaved integer PCM samples, as in a WAV file.

    For stacked clips, ``pcm`` has one row of bytes per clip.
    """

    sample_rate: int
    channels: int
    bits: int
    pcm: bytes | np.ndarray


def frames_in(seconds: float, sample_rate: int) -> int:
    """Convert a duration to a frame count, rounded down with a minimum of one."""
    return max(int(seconds * sample_rate), 1)


def decode(audio: Audio) -> np.ndarray:
    """Decode PCM to samples in [-1, 1] with shape (frames, channels)."""
    bits = audio["bits"]
    channels = audio["channels"]
    pcm = audio["pcm"]
    raw = np.frombuffer(pcm, np.uint8) if isinstance(pcm, bytes) else pcm
    if bits == 8:
        values = raw - 128.0
    elif bits == 24:
        parts = raw.view([("low", "<u2"), ("high", "i1")])
        values = parts["high"] * 65536.0 + parts["low"]
    else:
        values = raw.view(f"<i{bits // 8}")
    *batch_shape, n_samples = values.shape
    return (values * 2.0 ** (1 - bits)).reshape(
        *batch_shape, n_samples // channels, channels
    )


def mono(audio: Audio, seconds: float | None = None) -> np.ndarray:
    """Average the channels to mono, optionally truncating or zero-padding to ``seconds``."""
    signal = sum(np.moveaxis(decode(audio), -1, 0)) / audio["channels"]
    if seconds is None:
        return signal
    length = frames_in(seconds, audio["sample_rate"])
    resized = np.zeros((*signal.shape[:-1], length))
    resized[..., : signal.shape[-1]] = signal[..., :length]
    return resized


def rms(signal: np.ndarray) -> np.ndarray:
    """Compute the root mean square, or 0 for an empty signal."""
    return np.sqrt(
        np.vecdot(signal, signal) / max(signal.shape[-1], 1), dtype=np.float64
    )


def from_mono(signal: np.ndarray, sample_rate: int) -> Audio:
    """Encode a mono signal as 32-bit PCM, enough to preserve means of lower-bit-depth samples."""
    pcm = np.rint(signal * 2.0**31).astype("<i4", order="C").view(np.uint8)
    return {"sample_rate": sample_rate, "channels": 1, "bits": 32, "pcm": pcm}


def resample(signal: np.ndarray, n_out: int) -> np.ndarray:
    """Resample to ``n_out`` samples over the same duration, using ``truncated_spectrum``."""
    return np.fft.irfft(truncated_spectrum(signal, n_out), n_out, norm="forward")


def truncated_spectrum(signal: np.ndarray, n_out: int) -> np.ndarray:
    """Return the FFT components strictly below both the input and output Nyquist frequencies."""
    return np.fft.rfft(signal, norm="forward")[
        ..., : (min(signal.shape[-1], n_out) + 1) // 2
    ]
