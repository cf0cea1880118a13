import random

import numpy as np
import pyarrow as pa

from civiclake.llm import exact_dedup
from civiclake.llm.exact_dedup import exact_duplicates, find_representatives
from civiclake.llm.queries import exact_duplicate_groups
from tests.llm.corpora import (
    documents,
    edge_case_rows,
    generate_text,
    run_sql,
    write_corpus,
)
from tests.support import assert_same_rows


def test_duplicate_groups_match_sql_reference(spark, folder):
    expected = run_sql(folder, "exact_duplicate_groups")
    assert_same_rows(exact_duplicate_groups(spark, folder), expected)


def test_hash_collisions_do_not_merge_distinct_texts():
    texts = ["a", "b", "a", "", "ab", "b", ""]
    representatives = find_representatives(pa.array(texts), np.full(len(texts), -1))
    assert [texts[index] for index in representatives] == texts
    assert len(set(representatives)) == 4


def test_oversized_buckets_are_repartitioned_recursively(spark, tmp_path, monkeypatch):
    rng = random.Random(8)
    levels = []
    original_settle = exact_dedup._settle
    frequent_text = generate_text(rng, 60)
    rows = edge_case_rows() + [
        (n, frequent_text if n % 3 == 0 else generate_text(rng, n % 40))
        for n in range(450)
    ]

    def settle_spy(spill, level, bucket_bytes):
        levels.append(level)
        return original_settle(spill, level, bucket_bytes)

    monkeypatch.setattr(exact_dedup, "_settle", settle_spy)
    actual = exact_duplicates(documents(spark, rows), bucket_bytes=4000)
    assert_same_rows(
        actual, run_sql(write_corpus(tmp_path, rows), "exact_duplicate_groups")
    )
    assert max(levels) >= 2
