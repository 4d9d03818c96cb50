"""Small test corpora. All text in this module is synthetic."""

import random
from collections.abc import Iterable
from functools import cache

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.support import tables_folder
from watchgrain.llm.tables import DOCUMENTS_SCHEMA
from watchgrain.llm.tokens import get_tokenizer_path

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "row hash digest size set node region score found carried secrets shard offset length ids "
    "count rank leaf slice place doc copy own word sequence_id n_found repository"
).split()


def generate_text(
    n_words: int, seed: int | str, alphabet: str = "abcdefghijklmnop"
) -> str:
    """Generate short random words from ``alphabet``. Different seeds produce unrelated texts."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(n_words)
    )


def replace_words(text: str, n_replacements: int, seed: int | str) -> str:
    """Replace ``n_replacements`` randomly chosen words with new ones."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), n_replacements):
        words[index] = f"new{rng.randrange(10**9)}"
    return " ".join(words)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "x",
    "12 345 !!! ...",
    "  two  spaces\n\nand it's, we'LL \u00a0 no\u00a0break \u2003 em  ",
    "École ÉCOLE e\u0301cole İstanbul ΟΔΟΣ straße",
    "日本語のテキスト 😀😀 \x00 nul \x1c\x85 <|endoftext|> end",
    "z" * 30_000,
    generate_text(40_000, "long"),
]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a documents DataFrame from ``(doc_id, text[, lang[, source]])`` tuples."""
    padded = [(*row, None, None)[:4] for row in rows]
    return spark.createDataFrame(
        [(*row, len(row[1] or "")) for row in padded], DOCUMENTS_SCHEMA
    )


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return edge-case ``(doc_id, text)`` rows, plus a duplicate row, a duplicate ID and a null ID."""
    return [
        *enumerate(EDGE_CASE_TEXTS),
        (3, "x"),
        (4, "the same id again"),
        (None, "no id at all"),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMN_NAMES})


def read_fixture_rows(table: str, scale: str = "sf0.01") -> list[dict]:
    return pq.read_table(f"{tables_folder(scale)}/{table}.parquet").to_pylist()


def reference_token_ids(name: str, text: str | None) -> list[int]:
    """Return the token IDs that the ``tokenizers`` library produces for the full text."""
    return _tokenizer(name).encode(text or "", add_special_tokens=False).ids


@cache
def _tokenizer(name: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    tokenizer.encode_special_tokens = True
    return tokenizer
