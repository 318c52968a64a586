"""Small input tables that cover edge cases.

All data is synthetic, including the deliberately corrupted files and texts.
"""

from __future__ import annotations

import json
from datetime import datetime, timedelta
from math import inf, nan

import numpy as np

from tests.support import make_riff_chunk, make_tone, make_wav

PROJECT = "Orvane's Deep"
# A recording that spans midnight and cycles through the three labels' tones, four seconds each.
LONG_RECORDING = "long_20240228_235800.wav"
N_CALLS = 90
LABEL_FREQUENCIES_HZ = {1: 60, 2: 130, 3: 210}

TRAINABLE = 1
RUNNABLE = 2
ONE_CLASS = 3
BAD_MODEL = 4
STOPPED = 6

_SPECIAL_CHARS_NAME = "ré.wav-2 (b)%20+#.wav"
_OVERLONG_NAME = "é" * 140 + ".wav"


def at(hours: float) -> datetime:
    return datetime(2024, 3, 1) + timedelta(hours=hours)


def make_stored_file(path: str, content: bytes | str, hours: float = 0) -> tuple:
    """Build a ``stored_files`` row."""
    content = content.encode() if isinstance(content, str) else content
    return path, at(hours), len(content), content


def clip(
    file_name, offset_secs, label_id=1, *, user_id=1, certain=True, hours=0.0
) -> tuple:
    """Build a ``labeled_clips`` row."""
    return file_name, offset_secs, label_id, None, user_id, certain, None, at(hours)


def make_misclassification_line(
    file_name: str, offset: object, true_label: object, predicted_label: object
) -> str:
    """Build an evaluation report line for a misclassified example."""
    example_path = f"Test/{true_label}/{true_label}-{file_name}-{offset}.wav.npz"
    return f"{example_path} : should be {true_label} but came out as {predicted_label}"


def make_score_document(*blocks: tuple[object, dict]) -> str:
    """Build a JSON score document from ``(offset, {label_id: probability})`` pairs."""
    return json.dumps(
        [
            {
                "offset": offset,
                "scores": [
                    {"label_id": k, "probability": p} for k, p in scores.items()
                ],
            }
            for offset, scores in blocks
        ]
    )


def make_saved_model(classes: list, seed: int = 0, **overrides: object) -> str:
    rng = np.random.default_rng(seed)
    weights = np.zeros((len(classes), 96))
    weights[:, :12] = rng.normal(0, 0.05, (len(classes), 12))
    bias = 40 * weights.sum(axis=1)
    model = {"classes": classes, "bias": bias.tolist(), "weights": weights.tolist()}
    return json.dumps(model | overrides)


def build_input_tables() -> dict[str, list[tuple]]:
    """Return the rows of every input table, keyed by table name."""
    return {
        "projects": [
            (1, PROJECT),
            (2, "orvane's deep "),
            (3, None),
            (4, "No stations"),
        ],
        "monitoring_stations": [
            (1, 1),
            (2, 1),
            (3, 2),
            (4, 3),
            (5, None),
            (6, 99),
            (7, 2),
        ],
        "equipment": [
            *[("A", 1), ("A", 1), ("B", 2), ("B", 3), ("C", 4)],
            *[("D", 5), ("E", 6), ("F", 99), ("G", None), (None, 1)],
        ],
        "sound_labels": [
            (1, "hum"),
            (2, "whistle/high "),
            (3, "hum"),
            (4, None),
            (5, ".."),
        ],
        "annotators": [(1, "Ada"), (2, None)],
        "ml_models": [(1, 1), (2, 2), (3, None), (4, 99), (5, 4)],
        "model_iterations": _iterations(),
        "model_labels": _model_labels(),
        "audio_files": _catalog(),
        "labeled_clips": _clips(),
        "model_outputs": _outputs(),
        "stored_files": [
            *_recordings(),
            *_uploads(),
            *_models(),
            *_documents(),
            *_reports(),
        ],
    }


def _iterations() -> list[tuple]:
    return [
        (TRAINABLE, 1, at(1), "three tones", "ready_to_train", None),
        (RUNNABLE, 1, at(1), None, "ready_to_run", 70.0),
        (ONE_CLASS, 2, at(2), "", "ready_to_train", nan),
        (BAD_MODEL, 2, at(3), None, "ready_to_run", inf),
        (5, 3, at(4), "no project", "ready_to_run", 0.0),
        (STOPPED, 1, at(5), None, "running", 90.0),
        (7, 1, at(76), "just at the limit", "training", 90.0),
        (8, 1, at(10), None, "finished", 80.0),
        (9, 1, at(10), None, "finished", 90.0),
        (10, 1, at(40), None, "finished", 85.0),
        (11, 2, at(100), None, "finished", None),
        (12, 77, at(0), None, None, 50.0),
        (13, 4, at(0), None, "Ready_To_Run", 50.0),
        (14, 2, at(0), None, "running", None),
        (15, 1, at(0), None, "training", None),
        (16, 1, at(6), None, "trained", 95.0),
        (17, 1, at(6), None, "trained", 40.0),
        (18, 1, at(6), None, "trained", 99.0),
    ]


def _model_labels() -> list[tuple]:
    default_labels = [(1, None), (1, 0), (2, 2), (3, None), (4, 3), (None, 1)]
    return [
        *[
            (iteration, *row)
            for iteration in (TRAINABLE, RUNNABLE, 8, 9)
            for row in default_labels
        ],
        *[(ONE_CLASS, 1, 2), (ONE_CLASS, 2, None), (5, 1, None)],
        *[
            (10, 1, 2),
            (10, 2, 3),
            (10, 1, 3),
            (10, 404, None),
            (None, 1, 1),
            (999, 1, 505),
        ],
    ]


def _catalog() -> list[tuple]:
    sea_files = [
        row[0].removeprefix("/sea/")
        for row in _recordings()
        if row[0].startswith("/sea/")
    ]
    return [
        *[("/sea", name, "A") for name in sea_files if name != "unlisted.WAV"],
        *[
            ("/sea", "twice.wav", "A"),
            ("/backup", "twice.wav", "B"),
            ("/aside", "twice.wav", "A"),
        ],
        *[
            ("/sea/", "stereo.wav", "B"),
            ("/sea", "stereo.wav", "C"),
            ("/sea", "gone.wav", "A"),
        ],
        *[
            (None, "nowhere.wav", "A"),
            (None, LONG_RECORDING, "B"),
            ("/sea", None, "A"),
            (None, None, None),
        ],
        *[
            ("/sea", f"serial {sn}.wav", sn)
            for sn in ("a", "A ", "D", "E", "F", "G", None)
        ],
    ]


def _clips() -> list[tuple]:
    offsets = [
        0.0,
        -0.0,
        0.0005,
        1e-7,
        -0.0001,
        -1.5,
        2.3,
        6.0,
        9.5,
        10.0,
        10.01,
        1e7,
        1e17,
    ]
    file_names = dict.fromkeys(name for _, name, _ in _catalog())
    return [
        *[
            clip(LONG_RECORDING, 4.0 * ix, 1 + ix % 3, hours=ix)
            for ix in range(N_CALLS)
        ],
        *[
            clip(LONG_RECORDING, 0.0),
            clip(LONG_RECORDING, 0.0, 3, user_id=2, hours=-900),
            clip(LONG_RECORDING, 8.0, 4),
        ],
        *[
            clip(LONG_RECORDING, 2.0, certain=False),
            clip(LONG_RECORDING, 3.0, certain=None),
        ],
        *[
            clip(LONG_RECORDING, 4.0, 2, certain=False),
            clip(LONG_RECORDING, 1198.0),
            clip(LONG_RECORDING, 2399.0, 2),
        ],
        *[clip("stereo.wav", offset, 2) for offset in [*offsets, nan, inf, -inf, None]],
        *[clip(name, 0.0) for name in [*file_names, "unknown.wav"]],
        *[clip("twice.wav", 5.5), clip("twice.wav", 1.0, 5)],
        *[clip(LONG_RECORDING, 1.0, label) for label in (None, 404)],
        *[clip(LONG_RECORDING, 1.0, user_id=user) for user in (None, 404)],
        (LONG_RECORDING, 12.0, 1, 2, 2, True, "two\nlines", None),
        (LONG_RECORDING, 12.0, 1, 505, 2, True, "", at(3)),
        (LONG_RECORDING, 12.0, 1, 505, 2, True, None, at(3)),
        (None,) * 8,
    ]


def _outputs() -> list[tuple]:
    rng = np.random.default_rng(1)
    names = [
        LONG_RECORDING,
        "stereo.wav",
        "twice.wav",
        _SPECIAL_CHARS_NAME,
        'it\'s "x"\\ ',
        'it\'s "x"\\',
    ]
    names += ["a_20230229_000000.wav", "b_99991231_235959.WAV", "c_00010101_000001.wav"]
    names += [
        "d_20240101_240000.wav",
        "e_20240101_000060.wav",
        "f_20240101_000000.wav\n",
    ]
    offsets = [
        *range(-8, 60, 4),
        *range(1180, 1220, 4),
        *range(2385, 2410, 5),
        1.5,
        90_000,
    ]
    rows = [
        (
            int(rng.choice([RUNNABLE, STOPPED, 8, 9, 10, 999])),
            names[int(rng.integers(len(names))) * int(rng.random() < 0.5)],
            float(rng.choice(offsets)),
            float(rng.choice([4, 4, 5])),
            int(rng.choice([1, 2, 404])),
            float(rng.choice([0.5, 0.55, 0.7, 0.95, 1.0, rng.uniform(0.5, 1)])),
        )
        for _ in range(1200)
    ]
    return [
        *rows,
        *rows[:50],
        *[
            (8, LONG_RECORDING, -0.0, 4.0, 1, 0.6),
            (8, LONG_RECORDING, 0.0, 4.0, 1, 0.7),
            (8, LONG_RECORDING, 1e18, 4.0, 1, 0.6),
        ],
        *[
            (9, LONG_RECORDING, 50, 3000, 2, 0.8),
            (9, LONG_RECORDING, 70, 0, 1, 0.9),
            (9, LONG_RECORDING, -1e-20, 4, 1, 1),
        ],
        *[
            (8, LONG_RECORDING, 0.0, 4.0, 1, nan),
            (8, LONG_RECORDING, 0.0, 4.0, 1, nan),
            (8, LONG_RECORDING, nan, 4.0, 1, 0.9),
        ],
        *[(8, LONG_RECORDING, 4.0, inf, 1, 0.9), (11, "stereo.wav", -inf, 4.0, 3, inf)],
    ]


def _recordings() -> list[tuple]:
    rng = np.random.default_rng(2)

    def make_noise(seconds: float, sample_rate: int, channels: int = 1) -> np.ndarray:
        return rng.uniform(-0.5, 0.5, (int(seconds * sample_rate), channels))

    calls = np.concatenate(
        [make_tone(LABEL_FREQUENCIES_HZ[1 + ix % 3], 4, 500) for ix in range(N_CALLS)]
    )
    files = {
        LONG_RECORDING: make_wav(calls + rng.normal(0, 0.05, len(calls)), 500),
        "stereo.wav": make_wav(make_noise(10, 1000, 2), 1000),
        "twice.wav": make_wav(make_noise(6, 500), 500),
        "eight.wav": make_wav(
            make_noise(4.2, 801), 801, 8, after=make_riff_chunk(b"LIST", b"not audio")
        ),
        _SPECIAL_CHARS_NAME: make_wav(
            make_noise(8, 600, 4), 600, 24, before=make_riff_chunk(b"junk", b"odd")
        ),
        _OVERLONG_NAME: make_wav(make_noise(1, 500), 500),
        "fast.WAV": make_wav(make_noise(4.5, 44_100), 44_100, 32),
        "model rate.wav": make_wav(make_noise(5.5, 24_000), 24_000),
        "no suffix": make_wav(make_noise(4, 2000, 3), 2000),
        "silence.wav": make_wav(np.zeros(4000), 1000),
        "cut off.wav": make_wav(make_noise(9, 500, 2), 500)[:-4003],
        "one frame.wav": make_wav([0.25], 500),
        "empty.wav": make_wav([], 500),
        "header only.wav": make_wav(make_noise(1, 500), 500)[:44],
        "half a header.wav": make_wav(make_noise(1, 500), 500)[:30],
        "floats.wav": make_wav(make_noise(5, 500), 500, 32, coding=3),
        "junk.wav": b"RIFFjunk",
        "no bytes.wav": b"",
        "unlisted.WAV": make_wav(make_noise(2, 500), 500),
    }
    return [
        *[make_stored_file(f"/sea/{name}", content) for name, content in files.items()],
        make_stored_file("/backup/twice.wav", make_wav(make_noise(5, 800), 800)),
        make_stored_file("/aside/twice.wav", b"not audio"),
        make_stored_file("/logs/notes.txt", "notes"),
    ]


def _uploads() -> list[tuple]:
    durations = {
        "1/short.wav": 1,
        "1/exact.wav": 4,
        "2/long.wav": 30,
        "2/none.wav": 0,
        "2/..wav": 2,
    }
    durations |= {
        "3/same.wav": 3,
        "4/same.wav": 2,
        f"1/1-{LONG_RECORDING}-0.0.wav": 2,
        "404/unknown.wav": 5,
    }
    invalid_paths = [
        "1/.wav",
        "1/loud.WAV",
        "1/old.wav.bak",
        "1/dot.",
        "1/plain",
        "1/deeper/a.wav",
    ]
    invalid_paths += ["02/a.wav", "unsorted/a.wav", "a.wav", "7", f"{2**63}/a.wav"]
    files = {
        name: make_wav(
            make_tone(LABEL_FREQUENCIES_HZ.get(int(name[0]), 210), seconds, 800), 800
        )
        for name, seconds in durations.items()
    }
    files |= dict.fromkeys(invalid_paths, make_wav(make_tone(99, 1, 500), 500))
    files |= {"3/broken.wav": b"RIFF", f"2/2-{LONG_RECORDING}-4.0.wav": b""}
    return [
        make_stored_file(f"/training data/uploads/{name}", content)
        for name, content in files.items()
    ]


def _models() -> list[tuple]:
    models = {
        **{
            key: make_saved_model([3, 1, 404], key)
            for key in (RUNNABLE, 5, STOPPED, 16, 17)
        },
        BAD_MODEL: make_saved_model([1, 2])[:-9],
        18: make_saved_model([1, 1]),
        20: make_saved_model([1], weights=[[0.5] * 95]),
        21: make_saved_model([1, 2], bias=[0.0, nan]),
        22: make_saved_model(["1", "2"]),
        23: make_saved_model([]),
        24: make_saved_model([1, 2], bias=[0.0]),
        25: make_saved_model(
            [7], bias=[1], note="whole numbers and further keys are fine"
        ),
        26: f"[{make_saved_model([1, 2])}]",
        27: make_saved_model([1, 2]) + "}",
        28: "",
        29: make_saved_model([1, 2], bias=["0.5", 1]),
        30: make_saved_model([1.5, None]),
        31: make_saved_model([1, 2], weights=[[0.5] * 96, None]),
        "007": make_saved_model([1, 2]),
        "2/old": make_saved_model([1, 2]),
    }
    return [
        make_stored_file(f"/iterations/{key}/weights.json", text)
        for key, text in models.items()
    ]


def _documents() -> list[tuple]:
    valid_doc = make_score_document(
        (0, {1: 0.9, 2: 0.1}), (4.0, {1: 0.49999999, 2: 0.4999}), (8.0, {"1": 0.0})
    )
    entry = '{"label_id": 3, "probability": 0.75}'
    documents = {
        f"{STOPPED}/scores/stereo.wav": valid_doc,
        f"{STOPPED}/scores/gone.wav": valid_doc,
        f"{STOPPED}/scores/stranger.wav": valid_doc,
        f"{STOPPED}/scores/silence.wav": " [ ]\n",
        f"{STOPPED}/scores/{_SPECIAL_CHARS_NAME}": valid_doc[:-20],
        f"8/scores/{LONG_RECORDING}": make_score_document((0, {1: 0.2})),
        f"9/scores/{LONG_RECORDING}": make_score_document(
            (0, {1: 1}), (0, {1: 1}), (nan, {1: 0.9}), ("4", {1: 0.9})
        ),
        "9/scores/a.json/b.wav": make_score_document(
            (-4, {1: nan, 2: inf, 3: "0.9", 4: None, 5: 0.6})
        ),
        "9/scores/labels.wav": make_score_document(
            (1e3, {1.5: 0.9, None: 0.9, 2**70: 0.9, -2: 0.9})
        ),
        "9/scores/lists.wav": '[{"offset": 0, "scores": null}, {"offset": 4, "scores": []}, {}]',
        "9/scores/entries.wav": f'[{{"offset": 0, "scores": [7, null, "x", [], {entry}]}}]',
        "9/scores/nested.wav": f'[{{"offset": {{"a": [1]}}, "scores": [{entry}]}}, {valid_doc[1:]}',
        "9/scores/no list.wav": f'[{{"scores": {entry}, "offset": 0}}, {valid_doc[1:]}',
        "10/scores/stereo.wav": "",
        "10/scores/eight.wav": b"\xff\xfe garbage",
        "10/scores/object.wav": f'{{"offset": 0, "scores": [{entry}]}}',
        "10/scores/trailing.wav": valid_doc + " []",
        "10/scores/numbers.wav": f"[1, {valid_doc[1:]}",
        "10/scores/nulls.wav": "[null]",
        "10/scores/null.wav": "null",
        "10/scores/quotes.wav": valid_doc.replace('"', "'"),
        "11/scores/twice.wav": "[]",
        "999/scores/twice.wav": valid_doc,
        "09/scores/twice.wav": valid_doc,
    }
    return [
        make_stored_file(f"/iterations/{name}.json", text)
        for name, text in documents.items()
    ]


def _reports() -> list[tuple]:
    repeated_line = make_misclassification_line(LONG_RECORDING, 0.0, 1, 2)
    format_totals = "Found {} total mistakes out of {}".format
    edge_case_lines = [
        *[
            repeated_line,
            repeated_line,
            "",
            make_misclassification_line(LONG_RECORDING, "0.00", 1, 3),
            make_misclassification_line(_SPECIAL_CHARS_NAME, 0.0005, 2, 404),
        ],
        *[
            make_misclassification_line("a.wav", 4, 1, 2),
            make_misclassification_line("a.WAV", 4.0, 1, 2),
            make_misclassification_line("a.wav", ".", "", 2),
        ],
        *[
            make_misclassification_line("a.wav", "4.", 1, 2**63),
            make_misclassification_line("a b\x85.wav", ".5", "007", ""),
        ],
        *[
            f"{make_misclassification_line('a.wav', 1.0, 1, 2)} {make_misclassification_line('b.wav', 2.0, 3, 4)}",
            format_totals(7, 800),
        ],
        *[
            make_misclassification_line("a.wav", "9" * 400 + ".0", 1, 2),
            make_misclassification_line("$1\\.wav", "٣.0", 1, 2),
            format_totals(1, 2),
        ],
    ]
    reports = [
        ("8/eval.txt", "\n".join(edge_case_lines), 2),
        ("8/eval-9.txt", "\r".join(edge_case_lines), 1),
        (
            "9/eval.txt",
            "\r\n".join(
                [
                    make_misclassification_line(LONG_RECORDING, 0.0, 1, 3),
                    format_totals(1, 3),
                    "",
                ]
            ),
            1,
        ),
        ("9/eval-1.txt", "\n".join([repeated_line, format_totals(1, 4)]), 1),
        ("10/eval.txt", "\n".join([repeated_line, format_totals(1, 5)]), 1),
        ("10/eval-02.txt", "", 2),
        (
            "11/eval.txt",
            b"\xff\n" + f"{repeated_line}\n{format_totals(0, 0)}".encode(),
            0,
        ),
        ("12/eval.txt", f"{format_totals('', 5)}\n{format_totals(1, 5)}", 0),
        ("13/eval.txt", format_totals(1, 2**63), 0),
        ("14/eval.txt", format_totals(3893, 4000), 0),
        ("15/eval.txt", format_totals(9, 7), 0),
        (
            "999/eval.txt",
            "\n".join(
                [
                    make_misclassification_line(_SPECIAL_CHARS_NAME, 0.0005, 2, 1),
                    format_totals(1, 8),
                ]
            ),
            0,
        ),
        *[
            (name, repeated_line, 9)
            for name in ("8/eval-.txt", "8/eval.txt.bak", "08/eval.txt")
        ],
    ]
    return [
        make_stored_file(f"/iterations/{name}", text, hours)
        for name, text, hours in reports
    ]
