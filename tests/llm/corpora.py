"""Synthetic test documents and reference implementations used to verify results."""

from __future__ import annotations

import random
import re
import string
import tracemalloc

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import create_map, lit

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

# Column names that the operators use internally or return, plus two that need quoting.
CONFLICTING_COLUMNS = (
    "row key identity bucket order offset count copy copies rate size host lines hits rest data node group"
    " place first verdict guess encoded kept shard slot spans sketch score piece_ids n_dropped mix_key a.b `c"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "x",
    "  two   words ",
    "Ünï­cödé ▁mark 𝔘 漢字 🚂 non breaking space \x00 nul\x1c <s> </s> <unk> <0x41>",
    "same\nsame\n\n \nsame \nsame\r\nsame",
    "#*$ %& |<> 1 2 3 4 5 6 7 8 9",
    "a " * 700,
    "a" * 1500,
]


def generate_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 9)))
        for _ in range(num_words)
    )


def edited(text: str, seed: int, num_edits: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}at{index}"
    return " ".join(words)


def documents(spark, texts, ids=None, langs=None, sources=None) -> DataFrame:
    columns = [
        list(range(len(texts))) if ids is None else ids,
        texts,
        langs or ["xx"] * len(texts),
        sources or ["web"] * len(texts),
        [None if text is None else len(text) for text in texts],
    ]
    return spark.createDataFrame(pa.table(columns, schema=SCHEMA))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *(
            create_map(lit("own"), lit(name)).alias(name)
            for name in CONFLICTING_COLUMNS
        ),
    )


def assert_preserves_columns(result: DataFrame, added_columns: set[str]) -> None:
    """Assert that columns from ``with_conflicting_columns`` are unchanged, except those the operator adds."""
    assert len(set(result.columns)) == len(result.columns) and added_columns <= set(
        result.columns
    )
    rows = result.collect()
    assert rows and all(
        row[name] == {"own": name}
        for row in rows
        for name in set(CONFLICTING_COLUMNS) - added_columns
    )


def measure_peak_bytes(func) -> int:
    """Return the peak additional memory, in bytes, allocated by Python and NumPy during ``func()``."""
    tracemalloc.start()
    try:
        func()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def split_into_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def extract_shingles(text: str | None) -> set[tuple[str, ...]]:
    words = split_into_words((text or "").encode().lower().decode())
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }
