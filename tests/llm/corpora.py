"""Small test corpora and helpers. All texts are synthetic."""

import random
import re
from collections.abc import Sequence
from pathlib import Path
from string import ascii_lowercase, ascii_uppercase

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadtally.definitions import build_definition_sql
from tests.support.tables import make_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n",
    " \t\r\n\x0b\x0c ",
    "a",
    "two words",
    "It's  3,000 o'clock!\n\n\n  They'll   wait.\t\n",
    "İstanbul ΣΟΦΟΣ Straße cafe\u0301 \u0301x",
    "no\u00a0 break\u2003\n\u3000 wide\x85 \x1c\x1f end\u2028",
    "日本語のテキスト 🙂🙂 \x00nul",
    "before<|endoftext|>after <|endoftext|> \n<|endoftext|><|startoftext|><|endoftext",
    "a" * 3001,
    "same row twice",
    "same row twice",
]

_SYLLABLES = ["ba", "ke", "li", "mo", "nu", "ra", "se", "ti", "vo", "zen"]
_ASCII_LOWERCASE_TABLE = str.maketrans(ascii_uppercase, ascii_lowercase)


def generate_text(
    n_words: int, seed: int, syllables: Sequence[str] = tuple(_SYLLABLES)
) -> str:
    """Generate ``n_words`` pseudo-words from random syllables, deterministically for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def words_of(text: str | None) -> list[str]:
    """Split the text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def lower_ascii(text: str | None) -> str:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return (text or "").translate(_ASCII_LOWERCASE_TABLE)


def make_documents(spark: SparkSession, texts: Sequence[str | None]) -> DataFrame:
    """Create a DataFrame of ``doc_id`` and ``text``, with ids starting at 0."""
    return make_df(
        spark, "doc_id bigint, text string", list(enumerate(texts))
    ).coalesce(2)


def with_conflicting_columns(df: DataFrame, names: str) -> DataFrame:
    """Add string columns whose names collide with an operator's internal columns."""
    return df.withColumns({name: F.lit("mine") for name in names.split()})


def write_corpus(folder: Path, **tables: DataFrame) -> str:
    """Write each named table as Parquet under ``folder`` and return the folder's path."""
    for name, df in tables.items():
        df.write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


def run_reference_sql(
    name: str, docs: DataFrame, **extra_tables: DataFrame
) -> pa.Table:
    """Run the named SQL definition in DuckDB against the documents and any extra tables."""
    with duckdb.connect() as connection:
        for table_name, df in {"documents": docs, **extra_tables}.items():
            connection.register(table_name, df.toArrow())
        return connection.sql(build_definition_sql(name)).to_arrow_table()
