import random

import corpus_pipeline
from civiclake.llm.queries import read_documents
from civiclake.llm.runtime import materialise
from tests.llm.corpora import (
    CLASHING_NAMES,
    edge_case_rows,
    generate_text,
    write_corpus,
)


def test_each_stage_removes_only_its_target_defect(spark, tmp_path):
    rng = random.Random(15)
    clean_texts = [
        "\n".join(generate_text(rng, 70, lang) for _ in range(3))
        for lang in ["aa", "bb"] * 15
    ]
    unique_texts = [generate_text(rng, 80) for _ in range(3)]
    dirty_texts = {
        100: "12 + 34",
        101: clean_texts[0],
        102: f"{unique_texts[0]}\n{clean_texts[2].splitlines()[1]} ly",
        103: clean_texts[4].replace("\n", " "),
        104: " ".join(
            [unique_texts[1], *clean_texts[6].split()[5:65], unique_texts[2]]
        ),
    }
    rows = [(n, text, "bb" if n % 2 else "aa") for n, text in enumerate(clean_texts)]
    folder = write_corpus(tmp_path, rows + list(dirty_texts.items()) + edge_case_rows())
    docs = read_documents(spark, folder)
    stage_outputs = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_df = docs.selectExpr(
            "*", *(f"0 AS {name}" for name in [*CLASHING_NAMES, "language"])
        )
        docs = materialise(stage(spark, input_df, folder), name)
        assert docs.dtypes == read_documents(spark, folder).dtypes
        stage_outputs.append(
            dict(
                docs.filter("doc_id BETWEEN 0 AND 200")
                .select("doc_id", "text")
                .collect()
            )
        )

    expected = dict(enumerate(clean_texts)) | dirty_texts
    stage_changes = [
        {100: None},
        {101: None, 102: unique_texts[0]},
        {103: None},
        {104: f"{unique_texts[1]}  {unique_texts[2]}"},
    ]
    for actual, change in zip(stage_outputs, stage_changes):
        expected = {n: text for n, text in (expected | change).items() if text}
        assert actual == expected
    assert docs.filter("doc_id = 102").first().n_chars == len(unique_texts[0])
    pieces_df = corpus_pipeline.pack_sequences(spark, docs, folder)
    assert pieces_df.filter("start = 0").count() == docs.count()


def test_empty_corpus_returns_no_pieces(spark, empty_folder):
    pieces_df = corpus_pipeline.run(spark, empty_folder)
    assert pieces_df.collect() == [] and "sequence_id" in pieces_df.columns
