"""Word-based language identification with backoff to character n-grams.

A word in any language's vocabulary is scored by its log frequency in each language. An
out-of-vocabulary word gets the mean score of its known character n-grams, at the highest order with
a match (Jauhiainen, Lindén and Jauhiainen, VarDial 2016). The predicted language is the one with
the highest total score.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sonolake.llm.batches import rebatch_by_bytes, with_text_columns
from sonolake.llm.frames import (
    repartition_small_input,
    with_running_totals,
    sanitize_text,
)
from sonolake.llm.words import (
    RaggedArray,
    sizes_to_bounds,
    code_points,
    tokenize_letters,
    mix64,
    concat_ranges,
    span_hashes,
)
from sonolake.operators.scale import materialize, materialize_with_size
from sonolake.runtime import Batches, map_batches

# The value of ``n`` that marks whole-word rows in the model.
WORD_GRAM_ORDER = 0
# Smoothing: features unseen in a language count as this many times rarer than the rarest entry.
UNSEEN_FACTOR = 10

_WORD_COUNTS_SCHEMA = "lang string, text string, c long"
_KEY_COUNTS_SCHEMA = "lang string, n int, key long, c long"


def train_language_model(
    docs: DataFrame,
    *,
    max_gram: int = 5,
    max_entries: int = 4_000_000,
    text_col: str = "text",
    lang_col: str = "lang",
) -> DataFrame:
    """Train a ``(lang, n, key, gain)`` model from the word and n-gram counts of labelled rows.

    ``gain`` is a feature's log frequency minus that of an unseen feature. A model with more than
    ``max_entries`` rows is pruned to exactly that many, ranked by relative frequency, which is
    computed per language and ``n``. Rows with a null language or no letters are ignored, duplicate
    rows are counted each time, and empty input produces an empty model.
    """
    labelled = docs.select(
        F.col(lang_col).cast("string"), sanitize_text(text_col)
    ).toDF("lang", "text")
    words = map_batches(
        repartition_small_input(labelled.filter("lang IS NOT NULL")),
        _count_words,
        _WORD_COUNTS_SCHEMA,
    )
    words = words.groupBy("lang", "text").agg(F.sum("c").alias("c"))
    ngrams = map_batches(words, partial(_count_ngrams, max_gram), _KEY_COUNTS_SCHEMA)
    counts = materialize(ngrams.groupBy("lang", "n", "key").agg(F.sum("c").alias("c")))
    totals = materialize_with_size(
        counts.groupBy("lang", "n").agg(F.sum("c").alias("total"))
    )
    entries = counts.join(totals.for_join, ["lang", "n"]).withColumn(
        "share", F.expr("c / total")
    )
    top_entries, min_share = _select_most_frequent(entries, max_entries)
    gain = F.log(F.col("share") * UNSEEN_FACTOR / min_share)
    return top_entries.select("lang", "n", "key", gain.alias("gain"))


def identify_languages(
    docs: DataFrame, model: DataFrame, *, text_col: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and a ``score`` from 0 to 1, replacing existing columns with those names.

    Null texts and texts without letters get ``und`` with score 0, as do all texts if the model is
    empty. Long texts are never truncated, and ties go to the language that sorts first. Rows are
    scored independently, so duplicate rows get identical results and empty input produces empty
    output.
    """
    tables = docs.sparkSession.sparkContext.broadcast(
        _ModelLookupTables(model.toArrow())
    )
    predict = partial(_predict_languages, tables)
    return with_text_columns(docs, text_col, predict, "lang_pred string, score double")


def _select_most_frequent(entries: DataFrame, limit: int) -> tuple[DataFrame, float]:
    """Return the top ``limit`` entries by ``share`` and their minimum share; break ties by key."""
    share = F.col("share")
    histogram = materialize(entries.groupBy("share").agg(F.count("*").alias("n_tied")))
    histogram = with_running_totals(histogram, [-share], n_entries=F.col("n_tied"))
    histogram = histogram.withColumn(
        "room", limit - F.col("n_entries") + F.col("n_tied")
    )
    cutoff = histogram.filter("room > 0").orderBy("share").first()
    if cutoff is None:
        return entries.limit(0), 1.0
    if cutoff.n_tied <= cutoff.room:
        return entries.filter(share >= cutoff.share), cutoff.share
    ranked_ties = with_running_totals(
        entries.filter(share == cutoff.share), ["key", "lang", "n"], rank=F.lit(1)
    )
    selected_ties = ranked_ties.filter(F.col("rank") <= cutoff.room).drop("rank")
    return entries.filter(share > cutoff.share).unionByName(selected_ties), cutoff.share


class _ModelLookupTables:
    """The model stored as sorted arrays for vectorized key lookups."""

    def __init__(self, model: pa.Table) -> None:
        self.languages = sorted(pc.unique(model["lang"]).to_pylist())
        self.max_gram = pc.max(model["n"]).as_py() or 0
        self._by_length = []
        for n in range(self.max_gram + 1):
            rows = model.filter(pc.equal(model["n"], n)).sort_by("key")
            keys, sizes = np.unique(rows["key"].to_numpy(), return_counts=True)
            lang_indices = pc.index_in(
                rows["lang"], pa.array(self.languages, pa.string())
            ).to_numpy()
            self._by_length.append(
                (keys, sizes_to_bounds(sizes), lang_indices, rows["gain"].to_numpy())
            )

    def mean_gains(self, n: int, features: RaggedArray) -> np.ndarray:
        """Return the mean gain of known features per row and language, or zeros if none match."""
        keys, bounds, lang_indices, gains = self._by_length[n]
        query_keys, inverse = np.unique(
            features.values.view(np.int64), return_inverse=True
        )
        positions = keys.searchsorted(query_keys)
        is_known = (keys.searchsorted(query_keys, "right") > positions)[inverse]
        key_indices = positions[inverse[is_known]]
        row_indices = features.owners[is_known]
        sizes = bounds[key_indices + 1] - bounds[key_indices]
        n_languages = len(self.languages)
        entry_indices = concat_ranges(bounds[key_indices], sizes)
        flat_indices = (
            np.repeat(row_indices, sizes) * n_languages + lang_indices[entry_indices]
        )
        sums = np.bincount(
            flat_indices, gains[entry_indices], len(features) * n_languages
        ).reshape(-1, n_languages)
        return (
            sums
            / np.maximum(np.bincount(row_indices, minlength=len(features)), 1)[:, None]
        )


def _predict_languages(broadcast: Broadcast, texts: pa.Array) -> list[pa.Array]:
    tables: _ModelLookupTables = broadcast.value
    if not tables.languages:
        return [pa.repeat("und", len(texts)), pa.repeat(0.0, len(texts))]
    words = tokenize_letters(texts, digits=False)
    hashes = words.hashes()
    unique_hashes, unique_indices, inverse = hashes.kinds()
    gains = tables.mean_gains(
        WORD_GRAM_ORDER, RaggedArray(unique_hashes, np.arange(len(unique_hashes) + 1))
    )
    for n in range(tables.max_gram, 0, -1):
        if len(unseen := np.flatnonzero(~gains.any(axis=1))):
            gains[unseen] = tables.mean_gains(
                n, _hash_char_ngrams(words.strings(unique_indices[unseen]), n)
            )
    sums = np.stack(
        [
            RaggedArray(lang_gains[inverse], hashes.bounds).sums()
            for lang_gains in gains.T
        ],
        axis=1,
    )
    # Words in a text are not independent, so confidence grows with the square root of word count.
    logits = sums / np.sqrt(np.maximum(hashes.sizes, 1))[:, None]
    scores = 1 / np.exp(logits - logits.max(axis=1, keepdims=True)).sum(axis=1)
    has_letter = pc.match_substring_regex(texts, r"\pL")
    predictions = pa.array(tables.languages).take(sums.argmax(axis=1))
    return [
        pc.if_else(has_letter, predictions, "und"),
        pc.if_else(has_letter, scores, 0.0),
    ]


def _hash_char_ngrams(words: pa.Array, n: int) -> RaggedArray:
    """Hash each word's character n-grams, padding both ends with a space when ``n > 1``."""
    padded = pc.binary_join_element_wise(
        "", words.cast(pa.string()), "", " " if n > 1 else ""
    )
    joined = pc.binary_join(pa.ListArray.from_arrays([0, len(padded)], padded), "")[
        0
    ].as_py()
    lengths = pc.utf8_length(padded).to_numpy()
    counts = np.maximum(lengths - n + 1, 0)
    starts = concat_ranges(sizes_to_bounds(lengths)[:-1], counts)
    char_hashes = mix64(code_points(joined).astype(np.uint64))
    return RaggedArray(
        span_hashes(char_hashes, starts, starts + n), sizes_to_bounds(counts)
    )


def _count_words(batches: Batches) -> Batches:
    for batch in rebatch_by_bytes(_split_by_language(batches), 2 << 20):
        words = tokenize_letters(batch["text"], digits=False)
        _, unique_indices, inverse = words.hashes().kinds()
        lang = pa.repeat(batch["lang"][0], len(unique_indices))
        counts = np.bincount(inverse)
        texts = words.strings(unique_indices).cast(pa.string())
        yield pa.record_batch({"lang": lang, "text": texts, "c": counts})


def _count_ngrams(max_gram: int, batches: Batches) -> Batches:
    """Convert word counts into counts of word hashes and character n-gram hashes."""
    for batch in rebatch_by_bytes(_split_by_language(batches)):
        words = batch["text"]
        counts = batch["c"].to_numpy()
        for n in range(max_gram + 1):
            features = (
                tokenize_letters(words, digits=False).hashes()
                if n == WORD_GRAM_ORDER
                else _hash_char_ngrams(words, n)
            )
            keys, _, inverse = features.kinds()
            yield pa.record_batch(
                {
                    "lang": pa.repeat(batch["lang"][0], len(keys)),
                    "n": np.full(len(keys), n, np.int32),
                    "key": keys.view(np.int64),
                    "c": np.bincount(inverse, counts[features.owners]).astype(np.int64),
                }
            )


def _split_by_language(batches: Batches) -> Batches:
    for batch in batches:
        for lang in pc.unique(batch["lang"]):
            yield batch.filter(pc.equal(batch["lang"], lang))
