import random

import pytest

from civiclake.llm.documents import document_key
from tests.llm import corpora


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory) -> str:
    """Write regular documents in two languages plus edge cases, with null and conflicting labels."""
    rng = random.Random(1)
    rows = [
        (n, corpora.generate_text(rng, 80, lang), lang)
        for n, lang in enumerate(["aa", "bb"] * 20)
    ]
    rows += [(*row, None) for row in corpora.edge_case_rows()] + [
        (50, None, "aa"),
        (51, "123", "dd"),
    ]
    labels = [(n, n % 2, n % 3 // 2) for n in range(40)]
    labels += [
        (1, 0, 1),
        (2, None, None),
        (None, 1, 1),
        (-5, 1, 0),
        (50, 0, 0),
        (999, 1, 1),
    ]
    return corpora.write_corpus(tmp_path_factory.mktemp("odd-corpus"), rows, labels)


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory) -> str:
    return corpora.write_corpus(tmp_path_factory.mktemp("empty-corpus"), [])


@pytest.fixture(params=["sample", "odd", "empty"])
def folder(request, odd_folder, empty_folder) -> str:
    return {"odd": odd_folder, "empty": empty_folder}.get(
        request.param
    ) or corpora.sample_folder()


@pytest.fixture
def in_rank_order(spark):
    """Sort distinct (doc_id, text) rows in the operators' order, breaking id ties by hash."""

    def sort_by_document_key(rows: list[tuple]) -> list[tuple]:
        distinct_df = corpora.documents(spark, set(rows)).select("doc_id", "text")
        return [tuple(row) for row in distinct_df.orderBy(document_key()).collect()]

    return sort_by_document_key
