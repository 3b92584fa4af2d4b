"""Sample documents and pages for tests. All texts, sites and insults are synthetic."""

import random
import re
import string
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnout.operators.frames import create_local_frame

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Names that the operators use for output or internal columns.
CONFLICTING_COLUMNS = (
    *(
        "row",
        "document",
        "page",
        "count",
        "size",
        "key",
        "block",
        "group",
        "entry",
        "queue",
    ),
    *(
        "kept",
        "component",
        "copies",
        "lines",
        "score",
        "toxic",
        "term",
        "payload",
        "_salt",
        "a.b",
    ),
)


def random_text(seed: int, num_words: int, vocab_size: int = 5000) -> str:
    """Generate ``num_words`` random words separated by spaces."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def tokenize(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    """Split text into tokens, lowercasing ASCII letters only."""
    return re.findall(pattern, (text or "").translate(_LOWER))


# Nulls, blanks, unusual characters, very long texts, duplicate rows and boundary IDs.
EDGE_CASE_DOCUMENTS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\v\f"),
    (4, "One"),
    (5, "Éa éa\u00a0b \U0001f600\x00 日本語\x1f"),
    (6, random_text(0, 60_000)),
    (7, "x" * 20_000),
    (8, "same " * 3000),
    (9, "a row that is there twice"),
    (9, "a row that is there twice"),
    (None, "a row without an id"),
    (-(2**63), "the least id"),
    (2**63 - 1, "the greatest id"),
]


def documents(
    spark: SparkSession, rows: Iterable[tuple], extra_schema: str = ""
) -> DataFrame:
    """Create a DataFrame with ``doc_id``, ``text`` and any columns in ``extra_schema``."""
    return create_local_frame(
        spark, rows, f"doc_id long, text string{extra_schema and ', '}{extra_schema}"
    ).coalesce(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a literal column for each name in ``CONFLICTING_COLUMNS``."""
    return df.select("*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def read_table_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    """Read the given columns of a Parquet table in ``data_dir`` as row tuples."""
    rows = pq.read_table(
        f"{data_dir}/{table}.parquet", columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]


def sort_rows(rows: DataFrame | Iterable[tuple]) -> list[tuple]:
    """Return rows as tuples in a deterministic, null-safe order."""
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )
