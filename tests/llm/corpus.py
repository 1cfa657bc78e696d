"""Small test corpora and related helpers. All texts are synthetic."""

import random
import re
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillworks.sources.frames import create_local_dataframe

DOCUMENT_SCHEMA = "doc_id bigint, text string, source string"
# Column names that the operators use internally or that require quoting.
CONFLICTING_COLUMNS = "key Key_ found row line counts tie digest count size one _salt _slice a.b `c`".split()

_SYLLABLES = "ba de fi go hu ké la mo ni öp qu ra si tu".split()


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: object, num_words: int = 60) -> str:
    """Generate a deterministic line of random words that is distinct for each seed."""
    rng = random.Random(str(seed))
    return " ".join("".join(rng.choices(_SYLLABLES, k=3)) for _ in range(num_words))


def make_edge_case_documents() -> list[tuple]:
    """Build rows with nulls in every column, empty and long texts, and duplicate texts/ids/rows."""
    return [
        (1, None, "a"),
        (2, "", "a"),
        (3, " \t\n\x0b\x0c\r", None),
        (4, "One", "b"),
        (5, "ONE two", "b"),
        (
            6,
            "Ünï\u00a0côde 😀 e\u0301 İ\u2003wide\x00nul\x1c \x85 <|endoftext|> ΟΔΟΣ it's",
            "É",
        ),
        (7, "\n".join(generate_text(("long", line), 100) for line in range(300)), "c"),
        (8, "a b c " * 400, "c"),
        (9, "x" * 5000, ""),
        (10, generate_text("copied"), "a"),
        (11, generate_text("copied"), "b"),
        (12, generate_text("repeated row"), "a"),
        (12, generate_text("repeated row"), "a"),
        (13, generate_text("same id"), "b"),
        (13, generate_text("other text"), None),
        (None, generate_text("no id"), "a"),
        (None, None, None),
        (
            -14,
            f"#1 $2 <b>|&*%\n{generate_text(14)}\n\n \n \n{generate_text(14)}\r\n{generate_text(15, 200)}\n",
            "c",
        ),
    ]


def table(
    spark: SparkSession, rows: Iterable[tuple], schema: str = DOCUMENT_SCHEMA
) -> DataFrame:
    return create_local_dataframe(spark, rows, schema).repartition(3)


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Add columns whose names may collide or need quoting, each with its name as its value."""
    return df.select(
        "*", *(lit(name).alias(name) for name in (*CONFLICTING_COLUMNS, *extra_columns))
    )


def assert_conflicting_columns_preserved(result: DataFrame) -> None:
    assert len({name.lower() for name in result.columns}) == len(result.columns)
    rows = result.collect()
    assert rows and all(
        row[name] == name for row in rows for name in CONFLICTING_COLUMNS
    )


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Convert rows to a multiset for order-independent comparison."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))
