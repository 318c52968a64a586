"""Detect licence notices with a paragraph classifier and verify them against templates.

A multinomial logistic regression over unigrams and bigrams of licence text labels each paragraph
with a licence family, ``unknown`` (licence text from no known family) or ``none``. Training data
consists of synthetic notices built from ``license_notices``, augmented with word dropout and corpus
text, plus corpus paragraphs as negatives. The temperature and the prior of ``unknown`` are
calibrated on held-out examples. A predicted family is accepted only if the paragraph also matches
one of its templates, which may wrap onto neighbouring lines. The matched n-grams are then removed
and the remainder is classified again, since a notice may offer several licences.

Feature extraction, scoring and template matching are SQL expressions; MLlib fits the regression.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import cache, reduce
from itertools import chain, pairwise

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sonolake.llm import license_notices as notices
from sonolake.llm.frames import (
    create_literal_df,
    repartition_small_input,
    select_id_and_text,
    sanitize_text,
)
from sonolake.operators.scale import (
    broadcast_if_small,
    materialize,
    materialize_with_metrics,
)

NONE = "none"
UNKNOWN = "unknown"
PROPRIETARY = "proprietary"
CLASSES = (
    NONE,
    UNKNOWN,
    *dict.fromkeys([*notices.LICENSE_NAMES, *notices.LICENSE_CLAUSES]),
)
# Augmented variants per notice, in addition to the original. The last variant is held out.
N_VARIANTS = 3
DROPPED_WORDS_PERCENT = 8
# Words per line when simulating line-wrapped licence text.
LINE_WORDS = 9

_WORD_SEPARATOR_PATTERN = r"[^a-z0-9\p{L}]+"
_TEMPLATE_SHARE_SQL = (
    "array_max(transform(templates, t -> size(array_intersect(t, grams)) / size(t)))"
)


@dataclass(frozen=True)
class LicenseModel:
    """Calibrated intercepts and per-n-gram weights, each with one value per class in ``CLASSES``."""

    intercepts: list[float]
    weights: dict[str, list[float]]


def train_license_model(
    docs: DataFrame, *, max_paragraphs: int = 2_000, text_col: str = "text"
) -> LicenseModel:
    """Train the classifier, using up to ``max_paragraphs`` from ``docs`` as negative examples.

    Negatives are sampled by text hash, excluding paragraphs that resemble a template. If ``docs``
    is empty or has only null texts, the model is trained on the built-in examples alone.
    """
    ngram_table = _build_ngram_table(docs.sparkSession)
    examples = _build_training_examples(
        _sample_negative_paragraphs(docs, text_col, max_paragraphs, ngram_table)
    )
    ngrams = _extract_known_ngrams(examples, ["example"], ngram_table)
    terms = F.coalesce(F.col("grams").cast("array<string>"), F.array()).alias("terms")
    ngram_ids = [str(ngram_id) for ngram_id in _build_vocabulary().values()]
    vectorizer = CountVectorizerModel.from_vocabulary(ngram_ids, "terms", "features")
    dataset = vectorizer.transform(
        examples.join(ngrams, "example", "left").select("*", terms)
    )
    dataset = dataset.repartition(1).sortWithinPartitions("example")
    dataset = materialize(dataset.select("label", "held_out", "features"))
    regression = LogisticRegression(
        family="multinomial", regParam=2e-5, standardization=False, maxIter=40, tol=1e-4
    )
    model = regression.fit(dataset.filter("NOT held_out"))
    logit_scale, unknown_bias = _calibrate(model.transform(dataset.filter("held_out")))
    intercepts = (model.interceptVector.toArray() * logit_scale).tolist()
    intercepts[CLASSES.index(UNKNOWN)] += unknown_bias
    weights = (model.coefficientMatrix.toArray().T * logit_scale).round(4).tolist()
    return LicenseModel(
        intercepts, dict(zip(_build_vocabulary(), weights, strict=True))
    )


def find_license_notices(
    docs: DataFrame,
    model: LicenseModel,
    *,
    min_probability: float = 0.5,
    min_template_share: float = 0.7,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``(doc_id, paragraph, predicted, probability, template_share, family)`` per notice.

    Each line is a paragraph, indexed from 0; those classified as ``none`` are omitted.
    ``predicted`` is the most probable class. It becomes the ``family`` if its probability reaches
    ``min_probability`` and the paragraph contains at least ``min_template_share`` of the n-grams
    of one of its templates. Otherwise the family is ``unknown``. Notices are often line-wrapped,
    so neighbouring lines also count towards a clause or a complete name. Each additional family
    confirmed in the paragraph's remaining n-grams adds a row, except ``proprietary``, because
    other licences reserve rights too.

    Null or empty texts have no notices, and long texts are never truncated. Ties are broken by the
    order of ``CLASSES``. Duplicate rows report their notices once, and null ids are preserved.
    Other columns are ignored, and empty input returns an empty DataFrame.
    """
    spark = docs.sparkSession
    paragraph_key = ["doc_id", "paragraph", "version"]
    lines = F.posexplode(F.split("text", "\n")).alias("paragraph", "text")
    texts = repartition_small_input(
        select_id_and_text(docs, id_col, text_col)
    ).withColumn("version", F.xxhash64("text"))
    paragraphs = texts.select("doc_id", "version", lines)
    ngram_table = _build_ngram_table(spark)
    # Paragraphs with no in-vocabulary n-grams contain no licence text and are dropped here.
    candidates = _extract_known_ngrams(
        paragraphs, paragraph_key, ngram_table
    ).withColumn("unread", F.col("grams"))
    rows = (
        {"gram": _build_vocabulary()[ngram], "weights": row}
        for ngram, row in model.weights.items()
    )
    weights = create_literal_df(spark, rows, "gram int, weights array<double>")
    rows = (
        {
            "predicted": name,
            "templates": family_templates,
            "names": len(notices.LICENSE_NAMES.get(name, ())),
        }
        for name, family_templates in _build_templates().items()
    )
    template_schema = "predicted string, templates array<array<int>>, names int"
    templates = create_literal_df(spark, rows, template_schema)
    is_confident = F.col("probability") >= min_probability
    matches_template = F.col("template_share") >= min_template_share
    family = F.when(is_confident & matches_template, F.col("predicted")).otherwise(
        UNKNOWN
    )
    is_notice = F.col("predicted") != NONE
    has_match_sql = f"family != '{UNKNOWN}' AND template_share > 0"
    candidates = (
        _classify(candidates, weights, model.intercepts)
        .filter(is_notice)
        .select(*candidates.columns)
    )
    candidates = _with_context_ngrams(materialize(candidates), texts, ngram_table)
    pass_results = []
    while True:
        scored = _match_templates(
            _classify(candidates, weights, model.intercepts), templates
        )
        detections, metrics = materialize_with_metrics(
            scored.withColumn("family", family).filter(is_notice),
            open=f"count_if({has_match_sql})",
        )
        pass_results.append(detections)
        if not metrics["open"]:
            return reduce(DataFrame.unionByName, pass_results).select(
                "doc_id",
                "paragraph",
                "predicted",
                "probability",
                "template_share",
                "family",
            )
        candidates = detections.filter(has_match_sql).select(*candidates.columns)
        is_notice = F.expr(has_match_sql) & (F.col("family") != PROPRIETARY)


def license_report(
    docs: DataFrame, detections: DataFrame, *, id_col: str = "doc_id"
) -> DataFrame:
    """Return ``(doc_id, license, probability, families, n_notices)`` for each row of ``docs``.

    ``license`` is the family of the most confident notice in ``detections``, the earliest on a tie.
    It is ``unknown`` if no notice has a known family, and ``none`` if there are no notices. Rows
    with the same id, including a null id, share their notices.
    """
    sort_key = (
        f"struct(family = '{UNKNOWN}', -probability, paragraph, family, probability)"
    )
    summaries = detections.groupBy(F.col("doc_id").alias("holder")).agg(
        F.expr(f"min({sort_key}) AS best"),
        F.expr("sort_array(collect_set(family)) AS families"),
        F.expr("count(*) AS n_notices"),
    )
    ids = docs.select(F.col(id_col).cast("long").alias("doc_id"))
    return ids.join(summaries, F.expr("doc_id <=> holder"), "left").selectExpr(
        "doc_id",
        f"coalesce(best.family, '{NONE}') AS license",
        "best.probability",
        "coalesce(families, array()) AS families",
        "zeroifnull(n_notices) AS n_notices",
    )


def _build_notice_examples() -> list[tuple[str, str]]:
    """Return the built-in examples as ``(label, text)`` pairs."""
    sources = (
        (
            {**notices.LICENSE_NAMES, UNKNOWN: notices.OTHER_LICENSE_NAMES},
            notices.NAME_FORMATS,
        ),
        (notices.LICENSE_CLAUSES, notices.CLAUSE_FORMATS),
        ({NONE: notices.HARD_NEGATIVES}, notices.CLAUSE_FORMATS[:2]),
    )
    return [
        (label, fmt.format(text))
        for texts_by_label, formats in sources
        for label, texts in texts_by_label.items()
        for text in texts
        for fmt in formats
    ]


def _build_hard_examples() -> list[tuple[str, str]]:
    """Build hard positives (lines of wrapped clauses) and negatives (notice words out of context)."""
    positives = [
        (family, " ".join(words[start : start + LINE_WORDS]))
        for family, clauses in notices.LICENSE_CLAUSES.items()
        for words in map(_tokenize, clauses)
        for start in range(0, len(words) - LINE_WORDS, 2)
    ]
    names = {
        name.lower() for name in chain.from_iterable(notices.LICENSE_NAMES.values())
    }
    negatives = {
        " then ".join(
            word for word in _tokenize(text)[index % 2 :: 2] if word not in names
        )
        for index, (_, text) in enumerate(_build_notice_examples())
    }
    return positives + [(NONE, text) for text in sorted(negatives)]


def _tokenize(wording: str) -> list[str]:
    return re.findall("[a-z0-9]+", wording.lower())


def _extract_ngrams(wording: str) -> set[str]:
    """Return unigrams and bigrams, skipping those made up only of stop words and numbers."""
    words = _tokenize(wording)
    content_words = {
        word for word in words if word not in notices.STOP_WORDS and not word.isdigit()
    }
    return content_words | {
        " ".join(pair) for pair in pairwise(words) if content_words.intersection(pair)
    }


@cache
def _build_vocabulary() -> dict[str, int]:
    """Map each n-gram in the known families' notices to an id.

    Other licence names are left out of the vocabulary so that they behave like unseen ones.
    """
    texts = (
        text for label, text in _build_notice_examples() if label not in (NONE, UNKNOWN)
    )
    return {
        ngram: i
        for i, ngram in enumerate(sorted(set().union(*map(_extract_ngrams, texts))))
    }


def _build_templates() -> dict[str, list[list[int]]]:
    """Encode each family's names and clauses as lists of n-gram ids."""
    return {
        family: [
            sorted(_build_vocabulary()[ngram] for ngram in _extract_ngrams(text))
            for text in (
                *notices.LICENSE_NAMES.get(family, ()),
                *notices.LICENSE_CLAUSES.get(family, ()),
            )
        ]
        for family in CLASSES[2:]
    }


def _build_ngram_table(spark: SparkSession) -> DataFrame:
    """Build a broadcast lookup from each vocabulary n-gram's ``hash`` to its id, ``gram``."""
    rows = (
        {"gram": ngram_id, "words": ngram.split()}
        for ngram, ngram_id in _build_vocabulary().items()
    )
    table = create_literal_df(spark, rows, "gram int, words array<string>")
    return F.broadcast(
        table.selectExpr("gram", "xxhash64(words[0], get(words, 1)) AS hash")
    )


def _extract_known_ngrams(
    paragraphs: DataFrame, key_cols: list[str], ngram_table: DataFrame
) -> DataFrame:
    """Collect in-vocabulary n-gram ids as ``grams``, dropping paragraphs that have none."""
    words = F.split(F.lower("text"), _WORD_SEPARATOR_PATTERN).alias("words")
    bigrams_sql = (
        "inline(arrays_zip(words, slice(words, 2, size(words)))) AS (word, next)"
    )
    return (
        paragraphs.select(*key_cols, words)
        .selectExpr(*key_cols, bigrams_sql)
        .selectExpr(
            *key_cols, "explode(array(xxhash64(word), xxhash64(word, next))) AS hash"
        )
        .join(ngram_table, "hash")
        .groupBy(*key_cols)
        .agg(F.sort_array(F.collect_set("gram")).alias("grams"))
    )


def _with_context_ngrams(
    paragraphs: DataFrame, texts: DataFrame, ngram_table: DataFrame
) -> DataFrame:
    """Add ``around``, the n-grams of each paragraph and its context window.

    The window extends in both directions by the word count of the longest clause.
    """
    context_size = max(
        len(_tokenize(text))
        for text in chain.from_iterable(notices.LICENSE_CLAUSES.values())
    )

    def build_context_sql(first_line: str, n_lines: str, n_words: int) -> str:
        joined = f"lower(array_join(slice(lines, {first_line}, {n_lines}), ' '))"
        normalized = (
            f"trim(regexp_replace({joined}, r'{_WORD_SEPARATOR_PATTERN}', ' '))"
        )
        return f"substring_index({normalized}, ' ', {n_words})"

    preceding_sql = build_context_sql(
        f"greatest(n - {context_size}, 0) + 1",
        f"least(n, {context_size})",
        -context_size,
    )
    text = f"concat_ws(' ', {preceding_sql}, lines[n], {build_context_sql('n + 2', str(context_size), context_size)})"
    # Hashing the id makes the join key null-safe.
    doc_hash = F.xxhash64("doc_id", "version").alias("document")
    key_cols = ["document", "paragraph"]
    paragraph_indices = paragraphs.groupBy(doc_hash).agg(
        F.collect_set("paragraph").alias("numbers")
    )
    contexts = (
        texts.select(doc_hash, "text")
        .join(broadcast_if_small(paragraph_indices), "document")
        .select("document", "numbers", F.split("text", "\n").alias("lines"))
        .selectExpr("document", f"inline(transform(numbers, n -> struct(n, {text})))")
        .toDF(*key_cols, "text")
    )
    context_ngrams = _extract_known_ngrams(
        contexts, key_cols, ngram_table
    ).withColumnRenamed("grams", "around")
    return (
        paragraphs.select("*", doc_hash).join(context_ngrams, key_cols).drop("document")
    )


def _classify(
    paragraphs: DataFrame, weights: DataFrame, intercepts: list[float]
) -> DataFrame:
    """Deduplicate ``paragraphs`` and add the class ``predicted`` from their ``unread`` n-grams."""
    logits = ", ".join(
        f"sum(weights[{k}]) + {intercept}D" for k, intercept in enumerate(intercepts)
    )
    return (
        paragraphs.withColumn("gram", F.explode("unread"))
        .join(F.broadcast(weights), "gram")
        .groupBy(*paragraphs.columns)
        .agg(F.expr(f"array({logits}) AS logits"))
        .withColumn("top", F.array_max("logits"))
        .selectExpr(
            *paragraphs.columns,
            f"array{CLASSES}[int(array_position(logits, top)) - 1] AS predicted",
            "1 / aggregate(logits, 0D, (total, x) -> total + exp(x - top)) AS probability",
        )
    )


def _match_templates(classified: DataFrame, templates: DataFrame) -> DataFrame:
    """Add the predicted family's ``template_share`` and remove its n-grams from ``unread``.

    A template counts only if it overlaps ``unread``, so one name cannot confirm two families.
    Names differ by only a word or two, so neighbouring lines count only if they complete the name.
    """
    share_sql = """array_max(transform(templates, (t, n) -> CASE
                 WHEN NOT arrays_overlap(t, unread) THEN 0
                 WHEN n < names AND size(array_except(t, around)) > 0
                   THEN size(array_intersect(t, grams))
                 ELSE size(array_intersect(t, around)) END / size(t)))"""
    return (
        classified.join(F.broadcast(templates), "predicted", "left")
        .withColumn("template_share", F.expr(f"zeroifnull({share_sql})"))
        .withColumn(
            "templates", F.expr("filter(templates, t -> arrays_overlap(t, unread))")
        )
        .withColumn("unread", F.array_except("unread", F.flatten("templates")))
        .drop("templates", "names")
    )


def _sample_negative_paragraphs(
    docs: DataFrame, text_col: str, limit: int, ngram_table: DataFrame
) -> DataFrame:
    """Sample up to ``limit`` paragraphs, as ``text``, that match at most half of any template."""
    texts = docs.select(sanitize_text(text_col).alias("text"))
    sampled_texts = texts.filter(
        F.pmod(F.xxhash64("text"), F.lit(max(texts.count(), 1))) < limit
    )
    lines = sampled_texts.select(
        F.explode(F.split("text", "\n")).alias("text")
    ).distinct()
    sample = materialize(
        lines.withColumn("line", F.xxhash64("text")).orderBy("line").limit(limit)
    )
    templates = F.lit(str(list(chain.from_iterable(_build_templates().values()))))
    likely_notices = (
        _extract_known_ngrams(sample, ["line"], ngram_table)
        .withColumn("templates", F.from_json(templates, "array<array<int>>"))
        .filter(f"{_TEMPLATE_SHARE_SQL} > 0.5")
    )
    return sample.join(likely_notices, "line", "left_anti").select("text")


def _build_training_examples(negatives: DataFrame) -> DataFrame:
    """Return ``(example, label, held_out, text)`` for all notice variants and the negatives."""
    rows = [
        {"slot": slot, "label": CLASSES.index(label), "notice": text}
        for slot, (label, text) in enumerate(
            _build_notice_examples() + _build_hard_examples()
        )
    ]
    slot = F.pmod(F.hash("text"), F.lit(len(rows))).alias("slot")
    contexts = negatives.groupBy(slot).agg(F.min("text").alias("prose"))
    word_dropout_sql = f"""array_join(filter(split(notice, ' '), (word, i) -> form = 0
                    OR pmod(hash(slot, form, i), 100) >= {DROPPED_WORDS_PERCENT}), ' ')"""
    variants = (
        create_literal_df(
            negatives.sparkSession, rows, "slot int, label int, notice string"
        )
        .join(contexts, "slot", "left")
        .selectExpr("*", f"explode(sequence(0, {N_VARIANTS})) AS form")
        .selectExpr(
            "xxhash64(slot, form) AS example",
            "label",
            f"form = {N_VARIANTS} AS held_out",
            f"concat_ws(' ', if(form % 2 = 1, prose, NULL), {word_dropout_sql}) AS text",
        )
    )
    negative_examples = negatives.selectExpr(
        "xxhash64(text)",
        str(CLASSES.index(NONE)),
        f"pmod(hash(text), {N_VARIANTS + 1}) = 0",
        "text",
    )
    return materialize(variants.union(negative_examples).repartition(1))


def _calibrate(held_out: DataFrame) -> tuple[float, float]:
    """Grid-search the logit scale and the ``unknown`` bias that minimize held-out log loss."""
    adjust_logit_sql = (
        f"(x, k) -> x * sharpness + if(k = {CLASSES.index(UNKNOWN)}, shift, 0)"
    )
    best = (
        held_out.select("label", vector_to_array(F.col("rawPrediction")).alias("raw"))
        .selectExpr(
            "*", "explode(transform(sequence(5, 15), n -> n / 10)) AS sharpness"
        )
        .selectExpr("*", "explode(transform(sequence(-4, 4), n -> n / 2)) AS shift")
        .selectExpr("*", f"transform(raw, {adjust_logit_sql}) AS logits")
        .groupBy("sharpness", "shift")
        .agg(
            F.expr(
                "avg(ln(aggregate(logits, 0D, (s, x) -> s + exp(x))) - logits[label]) AS loss"
            )
        )
        .orderBy("loss", "sharpness", "shift")
        .first()
    )
    return best.sharpness, best.shift
