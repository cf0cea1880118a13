import random
import string
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from civiclake.llm import linking
from civiclake.llm.arrays import GOLDEN_RATIO_64, mix64
from civiclake.llm.linking import (
    DIGEST_COLUMNS,
    Similarity,
    content_digest,
    make_text_fetcher,
    find_group_representatives,
)
from civiclake.llm.near_dedup import (
    drop_near_duplicates,
    near_duplicates,
    super_minhash,
)
from civiclake.llm.queries import near_duplicate_groups
from tests.llm.corpora import (
    documents,
    apply_random_edits,
    brute_force_clusters,
    has_its_columns,
    edge_case_rows,
    generate_text,
    read_rows,
    split_words,
)
from tests.support import assert_same_rows, make_df

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def word_shingles(text: str | None, width: int) -> set:
    words = split_words((text or "").translate(LOWER))
    starts = range(max(len(words) - width + 1, 1)) if words else ()
    return {hash(tuple(words[n : n + width])) for n in starts}


def expected_groups(rows: list[tuple], width: int) -> list[tuple]:
    shingle_sets = {n: word_shingles(text, width) for n, (_, text) in enumerate(rows)}
    expected = []
    for n, cluster in brute_force_clusters(shingle_sets).items():
        min_doc_id = min(
            (rows[m][0] for m in cluster if rows[m][0] is not None), default=None
        )
        expected.append(
            (rows[n][0], len(shingle_sets[n]), min_doc_id, rows[n][0] == min_doc_id)
        )
    return expected


def signature_without_early_stop(elements: np.ndarray, num_slots: int) -> list[int]:
    signature = [2**64 - 1] * num_slots
    for element in elements:
        draws = mix64(
            element + GOLDEN_RATIO_64 * np.arange(1, num_slots + 1, dtype=np.uint64)
        )
        permutation = list(range(num_slots))
        for rank, (draw, fraction) in enumerate(
            zip(draws.tolist(), mix64(draws).tolist())
        ):
            swap_index = rank + ((draw >> 32) * (num_slots - rank) >> 32)
            permutation[rank], permutation[swap_index] = (
                permutation[swap_index],
                permutation[rank],
            )
            signature[permutation[rank]] = min(
                signature[permutation[rank]], rank << 48 | fraction >> 16
            )
    return signature


def test_early_stopping_does_not_change_signatures():
    sizes = np.array([1, 0, 2, 7, 60, 900, 0])
    elements = np.random.default_rng(0).integers(0, 2**64, sizes.sum(), np.uint64)
    element_sets = np.split(elements, np.cumsum(sizes)[:-1])
    expected = [
        signature_without_early_stop(element_set, 40) for element_set in element_sets
    ]
    assert super_minhash(elements, sizes, 40).tolist() == expected


def test_super_minhash_is_unbiased_with_lower_variance_than_minhash():
    num_pairs, num_slots = 2000, 100
    universe = np.random.default_rng(0).integers(0, 2**64, (num_pairs, 20), np.uint64)
    left, right = (
        super_minhash(subsets.ravel(), np.full(num_pairs, 15), num_slots)
        for subsets in (universe[:, :15], universe[:, 5:])
    )
    estimates = (left == right).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.005)
    assert estimates.var() < 0.65 * 0.25 / num_slots


def test_duplicate_groups_match_brute_force(spark, folder):
    rows = read_rows(folder, "documents", "doc_id", "text")
    assert_same_rows(
        near_duplicate_groups(spark, folder), expected_groups(rows, width=4)
    )


def test_handles_dense_clusters_chains_shared_passages_and_threshold_boundary(spark):
    rng = random.Random(2)
    base_text = generate_text(rng, 150)
    passage = generate_text(rng, 80)
    chain = [generate_text(rng, 200)]
    texts = [apply_random_edits(rng, base_text, rng.randint(1, 5)) for _ in range(400)]
    texts += [f"{passage} {generate_text(rng, rng.randint(5, 40))}" for _ in range(400)]
    for _ in range(30):
        chain.append(apply_random_edits(rng, chain[-1], 3))
    # Sharing 80 of 100 shingles exactly meets the Jaccard threshold; 79 of 100 falls just below it.
    for prefix, short_length in (("p", 84), ("q", 83)):
        texts += [
            " ".join(f"{prefix}{n}" for n in range(length))
            for length in (104, short_length)
        ]
    rows = list(zip(rng.sample(range(10_000), len(texts + chain)), texts + chain))
    assert_same_rows(
        near_duplicates(documents(spark, rows)), expected_groups(rows, width=5)
    )


def test_keeps_exactly_one_row_per_cluster(spark):
    rows = list(dict.fromkeys(edge_case_rows()))
    clusters = brute_force_clusters({row: word_shingles(row[1], 5) for row in rows})
    deduped_rows = drop_near_duplicates(documents(spark, edge_case_rows())).collect()
    actual = [frozenset(clusters[row.doc_id, row.text]) for row in deduped_rows]
    assert (
        len(actual) == len(set(actual)) == len(set(map(frozenset, clusters.values())))
    )
    assert -5 in [row.doc_id for row in deduped_rows] and all(
        map(has_its_columns, deduped_rows)
    )


@pytest.mark.parametrize("few_outsiders", [0, 10_000])
def test_single_bucket_finds_all_clusters_with_few_pair_comparisons(
    spark, monkeypatch, few_outsiders
):
    rng = random.Random(3)
    pair_counts = []
    original_verified = linking._verified
    shingle_sets = {
        n: {*range(30), *rng.sample(range(30, 90), rng.randint(5, 12))}
        for n in range(500)
    }
    texts_df = make_df(
        spark,
        "place int, content array<int>",
        *((n, sorted(shingle_sets[n])) for n in shingle_sets),
    )
    sketches = texts_df.select(
        "place", *content_digest(F.col("content")), F.array(F.lit(0)).alias("bands")
    )

    def verified_spy(pairs, *args):
        pair_counts.append(pairs.count())
        return original_verified(pairs, *args)

    monkeypatch.setattr(linking, "_verified", verified_spy)
    monkeypatch.setattr(linking, "_MEMBERS_PER_TILE", 8)
    similarity = Similarity(
        lambda content: F.transform(content, lambda n: F.xxhash64(n)), 80
    )
    similarity = replace(similarity, few_outsiders=few_outsiders)
    representatives = find_group_representatives(
        sketches, make_text_fetcher(texts_df), similarity
    )
    clusters = brute_force_clusters(shingle_sets)
    expected = [
        (n, min(cluster)) for n, cluster in clusters.items() if len(cluster) > 1
    ]
    assert_same_rows(
        sketches.join(representatives, list(DIGEST_COLUMNS)).select("place", "leader"),
        expected,
    )
    assert 50 < len(expected) < 450 and sum(pair_counts) < 5 * len(shingle_sets)
