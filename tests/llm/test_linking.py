"""Tests for finding shared LSH buckets and verifying candidate pairs without redundant scans."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from civiclake.llm import linking
from civiclake.llm.line_dedup import CharacterShingles
from civiclake.llm.linking import (
    Similarity,
    content_digest,
    make_text_fetcher,
    find_similar_groups,
)
from tests.support import assert_same_rows, executed_plan, make_df, recorded_plans


def test_bands_are_exploded_only_once(spark):
    texts_df = make_df(
        spark, "place int, content array<long>", (1, [7, 8]), (2, [8, 7]), (3, [8, 9])
    )
    content = F.col("content")
    sketches = texts_df.select(
        *content_digest(content), "place", content.alias("bands")
    )
    similarity = Similarity(lambda hashes: hashes, 80)
    with recorded_plans(spark) as plans:
        actual = find_similar_groups(
            sketches.withColumn("copies", F.lit(1)),
            make_text_fetcher(texts_df),
            similarity,
        )
    assert "".join(plans).count("Generate explode(bands") == 1
    assert_same_rows(actual.select("place"), [(1,), (2,)])


@pytest.mark.parametrize("listed", [0, 1, 100])
def test_shared_buckets_are_independent_of_large_bucket_limit(
    spark, monkeypatch, listed
):
    monkeypatch.setattr(linking, "_LARGE_BUCKETS", listed)
    rows = [(n, [-(2**63), -1 - n % 3, n // 2 if n < 100 else n]) for n in range(6000)]
    nodes_df = make_df(spark, "node long, bands array<long>", *rows)
    bucket_sizes = Counter(bucket for _, bands in rows for bucket in bands)
    expected = [
        (n, b, bucket_sizes[b])
        for n, bands in rows
        for b in bands
        if bucket_sizes[b] > 1
    ]
    assert_same_rows(linking._shared_buckets(nodes_df), expected)
    large_buckets_df = linking._explode_buckets(nodes_df).filter(
        linking._is_large_bucket(nodes_df)
    )
    assert large_buckets_df.filter(F.col("bucket") == -(2**63)).count() == (
        len(rows) if listed else 0
    )


@pytest.mark.parametrize("percent", [1, 50, 80, 100])
def test_duplicate_hashes_do_not_affect_pair_similarity(spark, percent):
    rng = random.Random(9)

    def generate_hashes() -> list[int]:
        return rng.choices(range(10), k=rng.randint(1, 30))

    rows = [(n, generate_hashes(), generate_hashes()) for n in range(2000)]
    pairs_df = make_df(spark, "pair int, ours array<long>, theirs array<long>", *rows)
    assert_same_rows(
        linking._compare_with_repeats(pairs_df, percent).select("pair", "similar"),
        [(n, 100 * len({*a} & {*b}) >= percent * len({*a, *b})) for n, a, b in rows],
    )


def test_candidate_shingles_are_exploded_with_whole_stage_codegen(spark):
    texts_df = make_df(
        spark, "node long, content string", (1, "abcdefghij"), (2, "a" * 20), (3, "b")
    )
    nodes_df = make_df(spark, "node long", (1,), (2,))
    shingles_df = linking._explode_shingles(
        nodes_df, texts_df, Similarity(CharacterShingles().sets, 80)
    )
    assert Counter(row.node for row in shingles_df.collect()) == {1: 3, 2: 1}
    assert re.search(r"\*\(\d+\) Generate explode", executed_plan(shingles_df))
