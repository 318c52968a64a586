"""Row-by-row reference implementations of the audio jobs, independent of Spark and sonolake."""

from __future__ import annotations

import json
import math
from collections import Counter, defaultdict
from functools import cache, cached_property
from pathlib import Path
from re import fullmatch
from types import SimpleNamespace
from typing import NamedTuple

import numpy as np
import pyarrow.parquet as pq

from tests.support import is_valid_filesystem_path, collect_tuples, run_sql

MEL_BAND_EDGES = 700 * (np.exp(np.linspace(0, math.log(1 + 12_000 / 700), 98)) - 1)


class Sound(NamedTuple):
    rate: int
    bits: int
    frames: np.ndarray
    truncated: bool = False

    @property
    def mono(self) -> np.ndarray:
        return self.frames.mean(axis=1)

    @property
    def fixed(self) -> np.ndarray:
        return np.concatenate([self.mono, np.zeros(4 * self.rate)])[: 4 * self.rate]

    @property
    def is_full(self) -> bool:
        return len(self.frames) == 4 * self.rate

    def blocks(self) -> list[Sound]:
        return [self.cut(start) for start in range(0, len(self.frames), 4 * self.rate)]

    def cut(self, start: int) -> Sound:
        return self._replace(frames=self.frames[start : start + 4 * self.rate])

    def clip(self, offset: float | None) -> Sound | None:
        if is_finite(offset) and 0 <= int(offset * self.rate) <= len(self.frames):
            return self.cut(int(offset * self.rate))
        return None


def is_finite(value: float | None) -> bool:
    return value is not None and math.isfinite(value)


def rms(samples: np.ndarray) -> float:
    return math.sqrt((samples**2).mean()) if samples.size else 0.0


def format_decimal(offset: float) -> str:
    return np.format_float_positional(offset, trim="0")


def parse_wav(content: bytes) -> Sound | None:
    def read_uint(data: bytes, start: int, size: int) -> int:
        return int.from_bytes(data[start : start + size], "little")

    if content[:4] != b"RIFF" or content[8:12] != b"WAVE":
        return None
    remaining, fmt_chunk = content[12:], None
    while len(remaining) >= 8 and not (fmt_chunk and remaining[:4] == b"data"):
        size = read_uint(remaining, 4, 4)
        fmt_chunk = remaining[8 : 8 + size] if remaining[:4] == b"fmt " else fmt_chunk
        remaining = remaining[8 + size + size % 2 :]
    if len(remaining) < 8 or len(fmt_chunk) < 16:
        return None
    channels = read_uint(fmt_chunk, 2, 2)
    rate = read_uint(fmt_chunk, 4, 4)
    bits = read_uint(fmt_chunk, 14, 2)
    if (
        read_uint(fmt_chunk, 0, 2) != 1
        or bits not in (8, 16, 24, 32)
        or not channels
        or not rate
    ):
        return None
    data = remaining[8 : 8 + read_uint(remaining, 4, 4)]
    sample_width = bits // 8
    aligned_data = data[: len(data) - len(data) % (sample_width * channels)]
    samples = np.frombuffer(aligned_data, np.uint8).reshape(
        -1, sample_width
    ) @ 256 ** np.arange(sample_width)
    samples = (
        samples - 128 if bits == 8 else samples - (samples >= 2 ** (bits - 1)) * 2**bits
    )
    frames = (samples / 2 ** (bits - 1)).reshape(-1, channels)
    return Sound(rate, bits, frames, len(data) < read_uint(remaining, 4, 4))


@cache
def triangles() -> np.ndarray:
    freqs = np.arange(1025)[:, None] * 24_000 / 2048
    rising = (freqs - MEL_BAND_EDGES[:-2]) / (
        MEL_BAND_EDGES[1:-1] - MEL_BAND_EDGES[:-2]
    )
    falling = (MEL_BAND_EDGES[2:] - freqs) / (MEL_BAND_EDGES[2:] - MEL_BAND_EDGES[1:-1])
    return np.minimum(rising, falling).clip(0)


def mel_power(signal: np.ndarray, rate: int, duration_secs: float = 4) -> np.ndarray:
    """Compute the mel power spectrogram from its definition, with shape (frames, bands)."""
    spectrum = np.fft.rfft(signal) / len(signal)
    band_limited = spectrum[
        np.arange(len(spectrum)) / duration_secs < min(rate, 24_000) / 2
    ]
    n_samples = int(duration_secs * 24_000)
    resampled = np.fft.irfft(band_limited, n_samples) * n_samples
    frames = np.array(
        [resampled[start : start + 2048] for start in range(0, n_samples - 2047, 512)]
    )
    hann_window = 0.5 - 0.5 * np.cos(2 * np.pi * np.arange(2048) / 2048)
    return np.abs(np.fft.rfft(frames * hann_window) / 2048) ** 2 @ triangles()


@cache
def _mel_mean_and_max(signal: bytes, rate: int) -> np.ndarray:
    power = mel_power(np.frombuffer(signal), rate)
    return 10 * np.log10(np.array([power.mean(axis=0), power.max(axis=0)]) + 1e-12)


def mean_mel_levels(sound: Sound) -> np.ndarray:
    return _mel_mean_and_max(sound.fixed.tobytes(), sound.rate)[0]


def predict_probabilities(model: dict, sound: Sound) -> list[float]:
    logits = np.array(model["bias"]) + np.array(model["weights"]) @ mean_mel_levels(
        sound
    )
    exp_logits = np.exp(logits - logits.max())
    return (exp_logits / exp_logits.sum()).tolist()


def parse_model(content: bytes) -> dict | None:
    try:
        model = json.loads(content)
        classes = model["classes"]
        bias = model["bias"]
        weights = model["weights"]
        is_valid = (
            0 < len(set(classes)) == len(classes) == len(bias) == len(weights)
            and all(type(label) is int for label in classes)
            and all(len(row) == 96 for row in weights)
            and all(math.isfinite(value) for row in [bias, *weights] for value in row)
        )
    except (ValueError, TypeError, KeyError):
        return None
    return model if is_valid else None


def parse_scores(content: bytes) -> list[tuple] | None:
    """Return (offset, label, probability) for each score, or None if the document is malformed."""
    try:
        blocks = json.loads(content.decode(errors="replace"))
    except ValueError:
        return None
    if type(blocks) is not list or any(type(block) is not dict for block in blocks):
        return None
    return [
        (
            float(block["offset"]),
            entry["label_id"],
            float(np.float32(entry["probability"])),
        )
        for block in blocks
        for entry in block.get("scores") or []
        if type(entry) is dict and type(entry.get("label_id")) is int
        if is_finite(block.get("offset")) and is_finite(entry.get("probability"))
    ]


class BruteForce:
    """Computes expected rows from a folder of input tables, with a method named after each job."""

    def __init__(self, folder: Path) -> None:
        self.folder = folder

    @cache
    def table(self, name: str) -> list[SimpleNamespace]:
        rows = pq.read_table(self.folder / f"{name}.parquet").to_pylist()
        return [SimpleNamespace(**row) for row in rows]

    @cache
    def by_id(self, name: str) -> dict[int, SimpleNamespace]:
        return {row.id: row for row in self.table(name)}

    @cached_property
    def files(self) -> dict[str, bytes]:
        return {row.path: row.content for row in self.table("stored_files")}

    def write_store(self, root: Path) -> None:
        """Write the stored files to disk under ``root``."""
        for path, content in self.files.items():
            if is_valid_filesystem_path(path):
                (root / path[1:]).parent.mkdir(parents=True, exist_ok=True)
                (root / path[1:]).write_bytes(content)

    @cached_property
    def sounds(self) -> dict[str, Sound]:
        parsed = {path: parse_wav(content) for path, content in self.files.items()}
        return {path: sound for path, sound in parsed.items() if sound}

    @cached_property
    def uploads(self) -> list[tuple[int, str, str]]:
        pattern = r"/training data/uploads/(0|[1-9][0-9]*)/([^/]+\.wav)"
        matches = filter(None, (fullmatch(pattern, path) for path in self.sounds))
        return [
            (int(match[1]), match[2], match[0])
            for match in matches
            if int(match[1]) < 2**63
        ]

    @cached_property
    def chains(self) -> dict[str, list[SimpleNamespace]]:
        """Map each file name to its catalog rows, joined to their stations and projects."""
        entries_by_name = defaultdict(list)
        for file in self.table("audio_files"):
            for recorder in self.table("equipment"):
                if (
                    file.name is None
                    or file.sn is None
                    or recorder.serial_number != file.sn
                ):
                    continue
                station = self.by_id("monitoring_stations").get(recorder.station_id)
                if project := station and self.by_id("projects").get(
                    station.project_id
                ):
                    full_path = (
                        None if file.path is None else f"{file.path}/{file.name}"
                    )
                    entry = {"path": file.path, "full": full_path, "station": station}
                    entries_by_name[file.name].append(
                        SimpleNamespace(**entry, project=project)
                    )
        return dict(entries_by_name)

    def iterations(self, status: str) -> list[tuple[int, int | None]]:
        project_by_model = {
            model.id: model.project_id for model in self.table("ml_models")
        }
        rows = self.table("model_iterations")
        return [
            (row.id, project_by_model.get(row.model_id))
            for row in rows
            if row.status == status
        ]

    def recordings(self, scope: str, scope_id: int | None) -> dict[str, str | None]:
        """Map each file name in a project or station to its full path."""
        recordings = {}
        for name, entries in self.chains.items():
            if folders := [
                entry.path for entry in entries if getattr(entry, scope).id == scope_id
            ]:
                non_null_folders = [folder for folder in folders if folder is not None]
                recordings[name] = (
                    f"{min(non_null_folders)}/{name}" if non_null_folders else None
                )
        return recordings

    def model(self, iteration_id: int) -> dict | None:
        return parse_model(
            self.files.get(f"/iterations/{iteration_id}/weights.json", b"")
        )

    @cache
    def examples(self, status: str = "ready_to_train") -> dict[tuple, SimpleNamespace]:
        """Return the training examples keyed by (iteration, class, clip name)."""
        candidates = []
        for iteration_id, project_id in self.iterations(status):
            for row in self.table("model_labels"):
                if row.iteration_id == iteration_id and row.label_id is not None:
                    candidates += [
                        (
                            (iteration_id, row.combine_with_id or row.label_id, name),
                            example,
                        )
                        for name, example in self._sources(row.label_id, project_id)
                    ]
        candidates.sort(
            key=lambda pair: (pair[1].source == "clip", pair[1].path), reverse=True
        )
        return dict(candidates)

    def _sources(self, label: int, project_id: int | None):
        for upload_label, name, path in self.uploads:
            if upload_label == label:
                yield name, SimpleNamespace(
                    source="upload", path=path, sound=self.sounds[path]
                )
        for row in self.table("labeled_clips"):
            if row.certain and row.label_id == label:
                for entry in self.chains.get(row.file_name, []):
                    recording = entry.project.id == project_id and self.sounds.get(
                        entry.full
                    )
                    if sound := recording and recording.clip(row.offset_secs):
                        name = f"{label}-{row.file_name}-{format_decimal(row.offset_secs)}.wav"
                        fields = {"path": entry.full, "sound": sound, "clip": row}
                        yield name, SimpleNamespace(source="clip", **fields)

    def scores(self, iteration_id: int, name: str, path: str | None):
        model = self.model(iteration_id)
        for block_idx, block in enumerate(
            self.sounds[path].blocks() if path in self.sounds else []
        ):
            probabilities = (
                predict_probabilities(model, block)
                if block.is_full
                else [0.0] * len(model["bias"])
            )
            for label, probability in zip(model["classes"], probabilities):
                yield iteration_id, name, 4.0 * block_idx, label, float(
                    np.float32(probability)
                ), block.is_full

    def runs(self, status: str):
        for iteration_id, project_id in self.iterations(status):
            if self.model(iteration_id):
                for name, path in self.recordings("project", project_id).items():
                    yield iteration_id, name, path

    def cuts(self):
        labels = self.by_id("sound_labels")
        for row in self.table("labeled_clips"):
            if row.label_id not in labels or row.user_id not in self.by_id(
                "annotators"
            ):
                continue
            for entry in self.chains.get(row.file_name, []):
                recording = self.sounds.get(entry.full)
                output_path = None
                sound = recording and recording.clip(row.offset_secs)
                project_name = entry.project.name
                label_name = labels[row.label_id].name
                if sound and project_name is not None and label_name is not None:
                    name = f"{row.file_name}-{format_decimal(row.offset_secs)}.wav"
                    output_path = f"{project_name}/Samples/{label_name}/{name}"
                yield row, entry, sound, output_path

    def clip_files(self) -> dict[str, tuple[str, Sound]]:
        clips = [
            (output_path, (entry.full, sound))
            for _, entry, sound, output_path in self.cuts()
            if output_path
        ]
        return dict(sorted(clips, key=lambda clip: clip[1][0], reverse=True))

    def extract_project_clips(self):
        for row, entry, sound, output_path in self.cuts():
            clip_fields = (
                entry.project.id,
                entry.path,
                row.file_name,
                row.offset_secs,
                row.label_id,
            )
            if sound:
                yield *clip_fields, "ok", output_path, len(sound.frames), rms(
                    sound.frames
                )
            elif entry.full in self.sounds:
                yield *clip_fields, "bad_offset", None, None, None
            else:
                status = "unreadable" if entry.full in self.files else "missing"
                yield *clip_fields, status, None, None, None

    def stream_extract_clips(self):
        for output_path, (path, sound) in self.clip_files().items():
            yield output_path, path, len(sound.frames), rms(sound.frames)

    def extract_detection_clips(self):
        iterations = self.by_id("model_iterations")
        latest_by_project = {}
        finished = (
            (iterations[key].updated, key, project_id)
            for key, project_id in self.iterations("finished")
        )
        for _, iteration_id, project_id in sorted(finished):
            if project_id in self.by_id("projects"):
                latest_by_project[project_id] = iteration_id
        paths = {
            key: self.recordings("project", project_id)
            for project_id, key in latest_by_project.items()
        }
        for *event, _, _ in collect_tuples(run_sql(self.folder, "detection_events")):
            iteration_id, name, label, start, end = event
            if iteration_id not in paths:
                continue
            if not (sound := self.sounds.get(path := paths[iteration_id].get(name))):
                yield *event, (
                    "unreadable" if path in self.files else "missing"
                ), None, None, None
                continue
            frames = sound.frames[
                int(start * sound.rate) : max(int(end * sound.rate), 0)
            ]
            if int(start * sound.rate) < 0 or not len(frames):
                yield *event, "outside", None, None, None
                continue
            output_path = f"iterations/{iteration_id}/Detections/{label}/{name}-{format_decimal(start + 0.0)}.wav"
            yield *event, "ok", output_path, len(frames), rms(frames)

    def clip_slices(self):
        paths = defaultdict(set)
        for file in self.table("audio_files"):
            if f"{file.path}/{file.name}" in self.sounds:
                paths[file.name].add(f"{file.path}/{file.name}")
        clips = [
            row for row in self.table("labeled_clips") if is_finite(row.offset_secs)
        ]
        for path, offset in {
            (p, row.offset_secs) for row in clips for p in paths[row.file_name]
        }:
            if sound := self.sounds[path].clip(offset):
                frames = sound.frames
                start = int(offset * sound.rate)
                first_sample = float(frames[0, 0]) if len(frames) else None
                yield path, offset, start, len(frames), rms(frames), first_sample
            else:
                yield path, offset, None, None, None, None

    def build_training_set(self):
        for key, example in self.examples().items():
            rate, _, frames, _ = example.sound
            yield *key, example.source, example.path, rate, len(frames), rms(frames)

    def training_features(self):
        for key, example in self.examples().items():
            for band, level in enumerate(mean_mel_levels(example.sound).tolist()):
                yield *key, band, level

    def nearest_centroid_classifier(self):
        for iteration_id, _ in self.iterations("ready_to_train"):
            sounds = {
                key: e.sound
                for key, e in self.examples().items()
                if key[0] == iteration_id
            }
            band_mask = (
                MEL_BAND_EDGES[1:-1]
                < min((sound.rate for sound in sounds.values()), default=0) / 2
            )
            vectors = {
                key: mean_mel_levels(sound)[band_mask] for key, sound in sounds.items()
            }
            centroids = {
                label: np.mean(
                    [v for key, v in vectors.items() if key[1] == label], axis=0
                )
                for label in sorted({key[1] for key in sounds})
            }
            for key, vector in vectors.items():
                predicted_label = min(
                    centroids,
                    key=lambda label: np.linalg.norm(centroids[label] - vector),
                )
                yield *key, predicted_label, predicted_label != key[1], int(
                    band_mask.sum()
                )

    def evaluate_saved_models(self):
        for iteration_id, _ in self.iterations("ready_to_run"):
            model = self.model(iteration_id)
            confusion_matrix = Counter(
                (
                    key[1],
                    model["classes"][
                        np.argmax(predict_probabilities(model, example.sound))
                    ],
                )
                for key, example in self.examples("ready_to_run").items()
                if model and key[0] == iteration_id
            )
            n_errors = sum(n for (a, b), n in confusion_matrix.items() if a != b)
            total = confusion_matrix.total()
            for pair, n in confusion_matrix.items():
                yield iteration_id, *pair, n, n_errors, total, round(
                    100 - n_errors / total * 100, 2
                )

    def recording_headers(self):
        for path in (path for path in self.files if path.lower().endswith(".wav")):
            if sound := self.sounds.get(path):
                n_frames, channels = sound.frames.shape
                status = (
                    "truncated" if sound.truncated else "ok" if n_frames else "empty"
                )
                yield path, status, sound.rate, channels, sound.bits, n_frames, n_frames / sound.rate
            else:
                yield path, "unreadable", None, None, None, None, None

    def segment_blocks(self):
        for path, sound in self.sounds.items():
            for block_idx, (rate, _, frames, _) in enumerate(sound.blocks()):
                yield path, block_idx, 4.0 * block_idx, rate, frames.shape[1], len(
                    frames
                ), rms(frames)

    def mono_mixdown(self):
        for path, sound in self.sounds.items():
            peak = float(np.abs(sound.mono).max(initial=0))
            yield path, sound.frames.shape[1], len(sound.frames), rms(sound.mono), peak

    def pad_or_trim_uploads(self):
        for label, _, path in self.uploads:
            n_frames = len(self.sounds[path].frames)
            resized = self.sounds[path].fixed
            action = (
                "padded"
                if n_frames < len(resized)
                else "trimmed" if n_frames > len(resized) else "kept"
            )
            yield path, label, n_frames, len(resized), action, rms(resized), float(
                resized[0]
            )

    def mel_spectrograms(self):
        for path, sound in self.sounds.items():
            for block_idx, block in enumerate(sound.blocks()):
                bands = _mel_mean_and_max(block.fixed.tobytes(), block.rate).T.tolist()
                yield from (
                    (path, block_idx, band, *values)
                    for band, values in enumerate(bands)
                )

    def score_blocks(self):
        for run in self.runs("ready_to_run"):
            yield from self.scores(*run)

    def score_project_recordings(self):
        for iteration_id, name, offset, label, probability, _ in self.score_blocks():
            if probability >= 0.5:
                yield iteration_id, name, offset, 4.0, label, probability

    stream_score_recordings = score_project_recordings

    def resume_stopped_scoring(self):
        for iteration_id, name, path in self.runs("running"):
            content = self.files.get(
                f"/iterations/{iteration_id}/scores/{name}.json", b""
            )
            scores, origin = parse_scores(content), "saved"
            if scores is None:
                scores = [row[2:5] for row in self.scores(iteration_id, name, path)]
                origin = "scored"
            for offset, label, probability in scores:
                if probability >= 0.5:
                    yield iteration_id, name, offset, 4.0, label, probability, origin

    def scoring_file_status(self):
        """Yield the expected status rows, excluding the message column."""
        for iteration_id, project_id in self.iterations("ready_to_run"):
            model = self.model(iteration_id)
            for name, path in self.recordings("project", project_id).items():
                sound = model and self.sounds.get(path)
                n_blocks = len(sound.frames) / (4 * sound.rate) if sound else 0
                error_conditions = {
                    "no_model": not model,
                    "no_path": path is None,
                    "missing": path not in self.files,
                    "unreadable": not sound,
                    "empty": n_blocks == 0,
                    "too_short": n_blocks < 1,
                }
                status = next(filter(error_conditions.get, error_conditions), "ok")
                yield iteration_id, name, status, math.ceil(n_blocks), math.floor(
                    n_blocks
                )

    def station_sounds(self, station_id: int) -> list[Sound]:
        paths = self.recordings("station", station_id).values()
        return [self.sounds[path] for path in paths if path in self.sounds]

    def recording_effort(self):
        for station in self.table("monitoring_stations"):
            if station.project_id in self.by_id("projects"):
                durations = [
                    len(s.frames) / s.rate for s in self.station_sounds(station.id)
                ]
                counts = len(self.recordings("station", station.id)), len(durations)
                n_blocks = sum(int(duration // 4) for duration in durations)
                yield station.project_id, station.id, *counts, float(
                    sum(durations)
                ), n_blocks

    def drain_iteration_queue(self):
        job_by_status = {"ready_to_train": "train", "ready_to_run": "run"}
        ready_iterations = [
            row for row in self.table("model_iterations") if row.status in job_by_status
        ]
        statuses = list(self.scoring_file_status())
        for position, row in enumerate(
            sorted(ready_iterations, key=lambda row: (row.updated, row.id)), 1
        ):
            if job_by_status[row.status] == "train":
                classes = [key[1] for key in self.examples() if key[0] == row.id]
                outcome = "trained" if len(set(classes)) > 1 else "training", len(
                    classes
                )
            else:
                n_blocks = sum(status[-1] for status in statuses if status[0] == row.id)
                outcome = "finished" if self.model(row.id) else "running", n_blocks
            yield position, row.id, job_by_status[row.status], *outcome

    def dispatch_next_iteration(self):
        _, dispatched_id, _, status, _ = next(self.drain_iteration_queue())
        for row in self.table("model_iterations"):
            yield row.id, row.status, (
                status if row.id == dispatched_id else row.status
            ), row.id == dispatched_id

    def queue_trained_iterations(self):
        return [
            (key, "ready_to_run")
            for key, _ in self.iterations("trained")
            if self.model(key)
        ]


brute_force = cache(BruteForce)
