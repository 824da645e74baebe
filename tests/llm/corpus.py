"""Small test corpora and related helpers. All text is synthetic."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Sequence
from functools import cache
from random import Random

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from kerbside.llm.tables import SCHEMAS
from tests.builders import table

# Column names the operators use themselves, for testing name collisions.
CONFLICTING_COLUMNS = (
    "_salt block component_id count digest features findings group hits host ids kept length listed_id "
    "n_tokens node offset original path payload piece pieces quality row rule score shard sketch text_hash "
    "tokenizer tree verdict"
).split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate deterministic multi-line text made of sentences of random pseudo-words."""
    rng = Random(seed)
    syllables = "an be ci do el fu gä hi jo ka lu mé no pa ri su to".split()
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    sentences = [
        " ".join(words[start : start + 9]).capitalize() + "."
        for start in range(0, num_words, 9)
    ]
    return "".join(sentence + rng.choice("  \n") for sentence in sentences).strip()


EDGE_CASE_ROWS = [
    (7, generate_text(1, 60)),
    (7, generate_text(1, 60)),
    (8, generate_text(1, 60)),
    (9, generate_text(2, 30)),
    (9, generate_text(3, 40)),
    (None, generate_text(1, 60)),
    (None, None),
    (1, None),
    (2, ""),
    (3, " \t\r\n"),
    (4, "One"),
    (-5, "𝒳 ÄÖ ſ\x00\u2028 e\u0301 <|endoftext|> it's"),
    (2**62, generate_text(4, 200_000)),
    (2**62 + 1, "x" * 20_000),
]


def make_documents(
    spark: SparkSession, rows: Iterable[Sequence], clashing: bool = False
) -> DataFrame:
    """Create a documents DataFrame, filling missing trailing values with null."""
    df = table(spark, SCHEMAS["documents"], rows)
    return with_conflicting_columns(df) if clashing else df


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a constant string column for each name in `CONFLICTING_COLUMNS`."""
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("mine")))


def count_row_occurrences(df: DataFrame, *columns: str) -> Counter:
    """Count the occurrences of each distinct row over the given columns (all by default)."""
    return Counter(tuple(row) for row in df.select(*(columns or df.columns)).collect())


def read_table_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a Parquet table in `data_dir` as row tuples."""
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


@cache
def library_ids(tokenizer_path: str, text: str | None) -> list[int]:
    """Encode the full text directly with the `tokenizers` library and return its token IDs."""
    return _tokenizer(tokenizer_path).encode(text or "", add_special_tokens=False).ids


def ids_to_bytes(token_ids: Sequence[int]) -> bytes:
    """Pack token IDs as little-endian uint32 bytes, matching the operators' output format."""
    return np.array(token_ids, "<u4").tobytes()


_tokenizer = cache(Tokenizer.from_file)
