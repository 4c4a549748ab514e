"""Small test corpora. All text is synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankloom.sources.tables import create_small_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "?!",
    "x",
    "Ünï 語彙 😀 ǅ İ",
    "a\x00b\r\nc d",
    "z" * 20_000,
]

# Names that could collide with the operators' internal columns.
CONFLICTING_COLUMN_NAMES = (
    *(
        "lines",
        "starts",
        "document",
        "removed",
        "dedup",
        "so_far",
        "latest",
        "contamination",
        "content",
        "verdict",
    ),
    *(
        "size",
        "set",
        "key",
        "label",
        "row",
        "value",
        "token",
        "score",
        "component_id",
        "rank",
        "block",
        "odd.name",
    ),
)


def make_documents_df(
    spark: SparkSession, rows: list[tuple], extra_columns: str = ""
) -> DataFrame:
    """Create a DataFrame of (doc_id, text, ...) rows with three partitions."""
    return create_small_df(
        spark, rows, f"doc_id long, text string {extra_columns}"
    ).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMN_NAMES})


def assert_columns_unchanged(result_df: DataFrame, input_df: DataFrame) -> None:
    assert result_df.dtypes == input_df.dtypes
    assert {
        tuple(row[name] for name in CONFLICTING_COLUMN_NAMES)
        for row in result_df.collect()
    } == {CONFLICTING_COLUMN_NAMES}


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def spaced_words(text: str | None) -> list[str]:
    return [word.decode() for word in ascii_lower(text).encode().split()]


def random_text(
    rng: random.Random,
    num_words: int,
    syllables: str = "ta ne ri so lu ma ke di po an el is",
) -> str:
    """Generate sentences of random words, each made of one to three ``syllables``."""
    words = [
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 3)))
        for _ in range(num_words)
    ]
    return " ".join(
        f"{word}." if index % 9 == 8 else word for index, word in enumerate(words)
    ).capitalize()
