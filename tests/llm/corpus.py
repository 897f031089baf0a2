"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundcast.sources.tables import create_small_dataframe

# Pass-through columns: names that the operators also use internally, and one that needs quoting.
CONFLICTING_COLUMNS = (
    "key",
    "row",
    "tie",
    "size",
    "copies",
    "hashes",
    "owner",
    "positions",
    "forms",
    "a.b",
)

_SYLLABLES = [
    "ka",
    "lo",
    "mi",
    "né",
    "ßu",
    "tra",
    "vo",
    "zen",
    "жи",
    "qui",
    "ba",
    "dor",
]


def generate_text(seed: object, n_words: int) -> str:
    rng = random.Random(str(seed))
    tokens = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 5))) for _ in range(n_words)
    )
    return " ".join(tokens)


def replace_words(text: str, seed: object, n_edits: int) -> str:
    """Return the text with ``n_edits`` randomly chosen words replaced."""
    rng = random.Random(str(seed))
    tokens = text.split(" ")
    for position in rng.sample(range(len(tokens)), n_edits):
        tokens[position] = f"edit{rng.randrange(3)}"
    return " ".join(tokens)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def shingles(tokens: Sequence[str], width: int) -> set[tuple[str, ...]]:
    n_windows = max(len(tokens) - width + 1, min(len(tokens), 1))
    return {tuple(tokens[start : start + width]) for start in range(n_windows)}


# (doc_id, text, source): nulls, blank texts, duplicate rows and ids, and a very long text.
EDGE_CASE_ROWS = [
    (-3, None, "a"),
    (-2, "", None),
    (-1, " \t\r\n\v\f", "b"),
    (None, None, None),
    (None, generate_text("no id", 70), "a"),
    (900, generate_text("no id", 70), "b"),
    *[(901, generate_text("twice", 60), "a")] * 2,
    (902, generate_text("first version", 60), "c"),
    (902, generate_text("second version", 60), "c"),
    (903, "one word\x00 😀 " + "x" * 5000, None),
    (904, generate_text("long", 40_000), "b"),
]


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text[, source])`` rows, adding ``CONFLICTING_COLUMNS``."""
    rows_with_source = [(*row, "a")[:3] for row in rows]
    df = create_small_dataframe(
        spark, rows_with_source, "doc_id long, text string, source string"
    )
    return df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})


def check_and_collect(result_df: DataFrame, *columns: str) -> list[tuple]:
    """Assert that the pass-through columns are unchanged and return ``columns`` as tuples."""
    rows = result_df.collect()
    assert result_df.columns[: 3 + len(CONFLICTING_COLUMNS)] == [
        "doc_id",
        "text",
        "source",
        *CONFLICTING_COLUMNS,
    ]
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)
    return [tuple(row[name] for name in columns) for row in rows]
