"""Executor-side mel spectrogram computation for a short audio clip or a stack of clips."""

from __future__ import annotations

from functools import cache
from typing import NamedTuple

import numpy as np

from sonolake.functions.signals import (
    MODEL_SAMPLE_RATE,
    Audio,
    frames_in,
    mono,
    resample,
)

# Parameters of the model input spectrogram: mel band count, window length, hop length, and the
# power added before taking the logarithm.
N_BANDS = 96
WINDOW_SAMPLES = 2048
HOP_SAMPLES = 512
POWER_FLOOR = 1e-12

# The triangular filter for band b starts at edge b, peaks at edge b + 1 and ends at edge b + 2.
BAND_EDGES_HZ = 700 * np.expm1(
    np.linspace(0, np.log1p(MODEL_SAMPLE_RATE / 2 / 700), N_BANDS + 2)
)

_WINDOW = (
    0.5 - 0.5 * np.cos(2 * np.pi * np.arange(WINDOW_SAMPLES) / WINDOW_SAMPLES)
) / WINDOW_SAMPLES
_BIN_HZ = np.fft.rfftfreq(WINDOW_SAMPLES, 1 / MODEL_SAMPLE_RATE)
# Weight of each FFT bin in each mel band, repeated for the bin's real and imaginary parts.
_MEL_FILTERBANK = np.column_stack(
    [
        np.interp(_BIN_HZ, BAND_EDGES_HZ[band : band + 3], [0, 1, 0])
        for band in range(N_BANDS)
    ]
).repeat(2, axis=0)

# Low-sample-rate audio is analysed at the first of these hop lengths that oversamples it by at
# least 1.5x. Each STFT frame then depends on its own samples plus _MARGIN samples on either side.
_COARSE_HOPS = (16, 20, 24, 32, 48, 64, 96, 128)
_OVERSAMPLING = 1.5
_MARGIN = 8
# Bins this far above that audio's highest frequency contain only spectral leakage from the window.
_NEAR_BINS = 8


class _BandWeights(NamedTuple):
    """Weights that map an STFT frame's spectral coefficients to mel band power.

    Every coefficient contributes its square. Coefficients that represent multiple bins also
    contribute pairwise products, indexed by ``left`` and ``right``.
    """

    of_squares: np.ndarray
    of_products: np.ndarray = _MEL_FILTERBANK[:0]
    left: np.ndarray = np.arange(0)
    right: np.ndarray = np.arange(0)


def mel_power(audio: Audio, seconds: float) -> np.ndarray:
    """Compute mel band power with shape (time steps, bands).

    The audio is first downmixed to mono and padded or truncated to ``seconds``.
    """
    coeffs, weights = _compute_stft(audio, seconds)
    power = (
        coeffs[..., weights.left, :] * coeffs[..., weights.right, :]
    ).mT @ weights.of_products
    n_coeffs, n_active_bands = weights.of_squares.shape
    power[..., :n_active_bands] += (
        coeffs[..., :n_coeffs, :] ** 2
    ).mT @ weights.of_squares
    return power


def band_levels(audio: Audio, seconds: float) -> np.ndarray:
    """Compute the time-averaged ``mel_power`` of each band, in dB."""
    coeffs, weights = _compute_stft(audio, seconds)
    power = (
        np.vecdot(coeffs[..., weights.left, :], coeffs[..., weights.right, :])
        @ weights.of_products
    )
    n_coeffs, n_active_bands = weights.of_squares.shape
    sum_squares = np.einsum("...ts,...ts->...t", coeffs, coeffs)
    power[..., :n_active_bands] += sum_squares[..., :n_coeffs] @ weights.of_squares
    return power_to_db(power / coeffs.shape[-1])


def count_time_steps(seconds: float) -> int:
    """Return the number of spectrogram time steps for the given duration."""
    return (frames_in(seconds, MODEL_SAMPLE_RATE) - WINDOW_SAMPLES) // HOP_SAMPLES + 1


def power_to_spectrogram(power: np.ndarray) -> np.ndarray:
    """Convert ``mel_power`` to network input: float32 dB values with shape (bands, time steps)."""
    return power_to_db(power.mT.astype("<f4", order="C"))


def power_to_db(power: np.ndarray) -> np.ndarray:
    """Convert power to decibels. Silence maps to -120 dB."""
    return 10 * np.log10(power + POWER_FLOOR)


def _compute_stft(audio: Audio, seconds: float) -> tuple[np.ndarray, _BandWeights]:
    """Return the STFT, with shape (coefficients, time steps), and its mel band weights.

    Low-sample-rate audio is fully determined by far fewer samples than the model rate uses.
    Upsampling, windowing and the FFT are all linear, so for such audio they are fused into one
    small matrix that gives the same result at a twentieth of the cost.
    """
    signal = mono(audio, seconds)
    n_samples = frames_in(seconds, MODEL_SAMPLE_RATE)
    if n_samples < WINDOW_SAMPLES:
        raise ValueError(
            f"{seconds} seconds are shorter than one step of the spectrogram"
        )
    for hop in _COARSE_HOPS:
        n_coarse, remainder = divmod(n_samples * hop, HOP_SAMPLES)
        if n_coarse >= _OVERSAMPLING * signal.shape[-1] and not remainder:
            transform, weights = _build_coarse_transform(hop)
            coarse = resample(signal, n_coarse)
            padded = np.hstack(
                [coarse[..., -_MARGIN:], coarse, coarse[..., : _MARGIN + 1]]
            )
            return (
                transform @ _frame_signal(padded, transform.shape[1], hop).copy().mT,
                weights,
            )
    frames = _frame_signal(resample(signal, n_samples), WINDOW_SAMPLES, HOP_SAMPLES)
    return _windowed_fft(frames).mT, _BandWeights(_MEL_FILTERBANK)


def _frame_signal(signal: np.ndarray, frame_length: int, hop: int) -> np.ndarray:
    return np.lib.stride_tricks.sliding_window_view(signal, frame_length, axis=-1)[
        ..., ::hop, :
    ]


def _windowed_fft(frames: np.ndarray) -> np.ndarray:
    return np.fft.rfft(frames * _WINDOW).view(np.float64)


@cache
def _build_coarse_transform(hop: int) -> tuple[np.ndarray, _BandWeights]:
    """Build the matrix that maps a frame's coarse samples to its spectrum, and its band weights.

    The matrix is a least-squares fit on sinusoids across the frequency range. The far bins are
    replaced by a few singular vectors that span them. The truncation error is well below the power
    floor: levels differ from the direct STFT by about 1e-8 dB.
    """
    n_window = hop * WINDOW_SAMPLES // HOP_SAMPLES
    max_bin = n_window / 2 / _OVERSAMPLING
    n_near = 2 * (int(max_bin) + _NEAR_BINS)
    fine_grid = np.arange(WINDOW_SAMPLES) / WINDOW_SAMPLES
    coarse_grid = np.arange(-_MARGIN, n_window + _MARGIN + 1) / n_window

    def make_sinusoids(n_freqs: int, normalized_times: np.ndarray) -> np.ndarray:
        bins = max_bin * np.sin(np.linspace(0, np.pi / 2, n_freqs))
        phases = 2 * np.pi * np.outer(bins, normalized_times)
        return np.vstack([np.cos(phases), np.sin(phases)])

    _, sigma, basis = np.linalg.svd(
        _windowed_fft(make_sinusoids(24, fine_grid))[:, n_near:], False
    )
    basis = basis[sigma > 1e-13]
    near, far = np.hsplit(_windowed_fft(make_sinusoids(n_window, fine_grid)), [n_near])
    target = np.hstack([near, far @ basis.T])
    transform = np.linalg.lstsq(make_sinusoids(n_window, coarse_grid), target)[
        0
    ].T.copy()
    left, right = np.triu_indices(len(basis))
    product_weights = basis[left] * basis[right] @ _MEL_FILTERBANK[n_near:]
    product_weights[left != right] *= 2
    significant = abs(product_weights).max(axis=1) * sigma[left] * sigma[right] > 1e-19
    square_weights = _MEL_FILTERBANK[
        :n_near, _MEL_FILTERBANK[:n_near].any(axis=0)
    ].copy()
    return transform, _BandWeights(
        square_weights,
        product_weights[significant],
        n_near + left[significant],
        n_near + right[significant],
    )
