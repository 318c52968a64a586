"""Read and write integer PCM WAV file headers."""

from __future__ import annotations

import struct
from typing import NamedTuple

import pyarrow as pa

from sonolake.functions.signals import Audio

_PCM_FORMAT = 1
_SAMPLE_BITS = (8, 16, 24, 32)
_CHUNK, _CHUNK_BYTES = "<4sI", 8
_FORMAT, _FORMAT_BYTES = "<HHIIHH", 16


class WavFile(NamedTuple):
    """An open WAV file. ``n_frames`` is the number of complete frames actually present."""

    file: pa.NativeFile
    sample_rate: int
    channels: int
    bits: int
    data_start: int
    n_frames: int
    truncated: bool

    def audio(self, start: int, stop: int) -> Audio:
        """Read frames ``[start, stop)`` as an audio column value, clamped to the available data."""
        frame_bytes = self.channels * self.bits // 8
        n_bytes = (min(stop, self.n_frames) - start) * frame_bytes
        offset = self.data_start + start * frame_bytes
        return {
            "sample_rate": self.sample_rate,
            "channels": self.channels,
            "bits": self.bits,
            "pcm": self.file.read_at(n_bytes, offset) if n_bytes > 0 else b"",
        }


def open_wav(file: pa.NativeFile, size: int | None = None) -> WavFile | None:
    """Locate the format and data chunks, reading only headers. Return None if unreadable.

    If the full file ``size`` is provided, ``file`` only needs the bytes before the sample data.
    """
    size = size or file.size()
    header = file.read_at(12, 0) if size >= 12 else b""
    if header[:4] != b"RIFF" or header[8:] != b"WAVE":
        return None
    offset, audio_format = 12, None
    while offset + _CHUNK_BYTES <= size:
        chunk_id, declared_size = struct.unpack(
            _CHUNK, file.read_at(_CHUNK_BYTES, offset)
        )
        offset += _CHUNK_BYTES
        actual_size = min(declared_size, size - offset)
        if chunk_id == b"fmt ":
            if actual_size < max(declared_size, _FORMAT_BYTES):
                return None
            fmt_body = file.read_at(_FORMAT_BYTES, offset)
            format_tag, channels, rate, _, _, bits = struct.unpack(_FORMAT, fmt_body)
            if format_tag != _PCM_FORMAT or bits not in _SAMPLE_BITS:
                return None
            if channels == 0 or not 0 < rate < 2**31:
                return None
            audio_format = (rate, channels, bits)
        elif chunk_id == b"data" and audio_format:
            n_frames = actual_size // (channels * bits // 8)
            return WavFile(
                file, *audio_format, offset, n_frames, actual_size < declared_size
            )
        offset += declared_size + declared_size % 2
    return None


def encode_wav(audio: Audio) -> bytes:
    """Encode an audio value as a WAV file, preserving its format and samples exactly."""
    rate, channels, bits, pcm = (
        audio[key] for key in ("sample_rate", "channels", "bits", "pcm")
    )
    frame_bytes = channels * bits // 8
    fmt_body = struct.pack(
        _FORMAT,
        _PCM_FORMAT,
        channels,
        rate,
        rate * frame_bytes % 2**32,
        frame_bytes % 2**16,
        bits,
    )
    return _pack_chunk(
        b"RIFF", b"WAVE" + _pack_chunk(b"fmt ", fmt_body) + _pack_chunk(b"data", pcm)
    )


def _pack_chunk(chunk_id: bytes, body: bytes) -> bytes:
    return struct.pack(_CHUNK, chunk_id, len(body)) + body + b"\0" * (len(body) % 2)
