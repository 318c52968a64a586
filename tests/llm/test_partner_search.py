"""Test that sketches, representatives and bucket splitting miss no matches.

Also check that texts are not shuffled unnecessarily.
"""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from sonolake.llm import partner_search
from sonolake.llm.frames import repartition_small_input
from sonolake.llm.jaccard_join import prefix_signatures
from sonolake.llm.set_join import SetJoin, Similarity
from sonolake.operators.scale import materialize
from tests.llm.support import (
    NO_BROADCAST_CONF,
    apply_random_edits,
    make_df,
    make_text,
    shingle_set,
)
from tests.support import configured


@pytest.mark.parametrize("n_heads", [0, 2])
def test_partner_search_matches_brute_force(spark, monkeypatch, n_heads):
    monkeypatch.setattr(partner_search, "MAX_HEADS", n_heads)
    monkeypatch.setattr(partner_search, "SEEKERS_PER_PART", 16)
    rng = random.Random(n_heads)
    similarity = Similarity(3, 0.7)
    texts = [
        apply_random_edits(make_text(0, rng.randrange(20, 40)), rng.randrange(5), n)
        for n in range(400)
    ]
    docs_df = make_df(spark, enumerate(texts))
    signatures_df = prefix_signatures(docs_df, similarity, 4096)
    signatures_df = signatures_df.selectExpr(
        "*", "item DIV 2 AS owner", "size(keys) AS n_prefix"
    )

    def add_text(df):
        return df.join(docs_df.toDF("item", "text"), "item")

    with configured(spark, NO_BROADCAST_CONF):
        actual = (
            SetJoin(materialize(signatures_df), add_text, similarity)
            .repeats("owner")
            .collect()
        )

    pairs = combinations(enumerate(shingle_set(text.split(), 3) for text in texts), 2)
    similar_pairs = [
        (a, b) for (a, x), (b, y) in pairs if 10 * len(x & y) >= 7 * len(x | y)
    ]
    edges = [(a, b) for a, b in similar_pairs if a // 2 != b // 2]
    expected = {a: True for a, _ in edges} | {b: False for _, b in edges}
    assert {row.item: row.is_first for row in actual} == expected


@pytest.mark.parametrize("n_files", [1, 4])
def test_small_input_is_repartitioned_only_with_too_few_files(
    spark, tmp_path, capsys, n_files
):
    df = spark.range(50_000, numPartitions=n_files).selectExpr(
        "sha2(string(id), 256) AS text"
    )
    df.write.parquet(path := str(tmp_path / "texts"))
    repartition_small_input(spark.read.parquet(path)).explain()
    assert ("Exchange" in capsys.readouterr().out) == (n_files == 1)
