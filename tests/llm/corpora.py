"""Small test corpora. All texts, including the malformed ones, are synthetic."""

import os
import random
import re
from collections.abc import Hashable, Iterable, Mapping
from itertools import combinations
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from civiclake.sql_definitions import load_definition
from tests.support import make_df

# Input column names that collide with the operators' intermediate columns.
CLASHING_NAMES = (
    "doc place content node _key _found _finding _follows line hash start col".split()
)

SYLLABLES = {
    "aa": "th er an on ing ly wh ed st ble".split(),
    "bb": "sch ung ei ü keit ver zu ä pf ß".split(),
    "cc": "ка ло ми ст ва ну же то ри сь".split(),
}


def generate_text(rng: random.Random, num_words: int, lang: str = "aa") -> str:
    """Generate random words of one to five syllables in a synthetic language."""
    syllables = SYLLABLES[lang]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 5))) for _ in range(num_words)
    )


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"x{rng.randrange(10**6)}"
    return " ".join(words)


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering nulls, blanks, duplicate rows and IDs, unusual characters and long text."""
    rng = random.Random(0)
    duplicate_text = generate_text(rng, 70)
    null_id_text = generate_text(rng, 70)
    texts = [
        None,
        None,
        "",
        "",
        " \t\r\n\v\f",
        "\n\n",
        "x",
        "X",
        "É",
        "é",
        "12 34 ?!",
        "a\0b \0",
    ]
    texts += ["😀 窓口は三階 é İSTANBUL ΟΔΟΣ ﬁn", "a▁b ▁ <s> <|endoftext|>  it's "]
    texts += [
        "z" * 3000,
        "la " * 400,
        "\n".join(generate_text(rng, 200) for _ in range(60)),
    ]
    rows = [(-5, duplicate_text)] * 3 + [
        (-4, duplicate_text),
        (-4, generate_text(rng, 60)),
        (-3, duplicate_text.upper()),
    ]
    rows += [
        (None, null_id_text),
        (None, null_id_text),
        (None, generate_text(rng, 60)),
        (None, None),
    ]
    return rows + list(enumerate(texts, start=10**12))


def documents(spark, rows: Iterable[tuple], extra_schema: str = ""):
    """Build a multi-partition DataFrame of `doc_id`, `text` and the `CLASHING_NAMES` columns."""
    docs = make_df(
        spark, f"doc_id bigint, text string {extra_schema}", *rows
    ).repartition(3)
    return docs.selectExpr("*", *(f"'mine' AS {name}" for name in CLASHING_NAMES))


def has_its_columns(row) -> bool:
    return all(row[name] == "mine" for name in CLASHING_NAMES)


def write_corpus(folder: Path, rows: list[tuple], labels: list[tuple] = ()) -> str:
    """Write the documents (doc_id, text, lang) and labels (doc_id, quality, toxic) as Parquet."""

    def write_table(name: str, schema: pa.Schema, values: Iterable[tuple]) -> None:
        records = [dict(zip(schema.names, row)) for row in values]
        pq.write_table(
            pa.Table.from_pylist(records, schema), folder / f"{name}.parquet"
        )

    string_fields = dict.fromkeys(["text", "lang", "source"], pa.string())
    write_table(
        "documents",
        pa.schema({"doc_id": pa.int64(), **string_fields, "n_chars": pa.int64()}),
        rows,
    )
    label_fields = dict.fromkeys(["quality", "toxic"], pa.int32())
    write_table("labels", pa.schema({"doc_id": pa.int64(), **label_fields}), labels)
    return str(folder)


def sample_folder(scale: str = "sf0.01") -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def read_rows(folder: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{folder}/{table_name}.parquet")
    return list(zip(*(table[name].to_pylist() for name in columns)))


def run_sql(folder: str, name: str) -> list[tuple]:
    connection = duckdb.connect()
    connection.execute(f"CREATE VIEW documents AS FROM '{folder}/documents.parquet'")
    return connection.execute(load_definition(name)).fetchall()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def brute_force_clusters(
    sets: Mapping[Hashable, set], threshold_pct: int = 80
) -> dict[Hashable, set]:
    """Map each key to its connected component, linking sets that meet the Jaccard threshold."""
    clusters = {key: {key} for key in sets}
    for a, b in combinations(sets, 2):
        overlap = len(sets[a] & sets[b])
        if overlap and 100 * overlap >= threshold_pct * (
            len(sets[a]) + len(sets[b]) - overlap
        ):
            merged = clusters[a] | clusters[b]
            clusters.update(dict.fromkeys(merged, merged))
    return clusters
