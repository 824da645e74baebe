"""Find exact duplicates by comparing full texts in Patricia tries, so hash collisions cannot affect results.

Length and hash are used only as partition keys. Each task inserts its texts into a trie whose
terminals track the minimum id. A text is only partially aggregated in two cases: it has so many copies
that they were salted across several tasks, or the trie exceeded its memory limit and spilled the text's
subtree. Such a text is written to shared storage with its partial minimum id and count, and a
much smaller recursive pass merges the partial results.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from hashlib import sha256
from itertools import count

from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat_ws,
    isnotnull,
    isnull,
    length,
    lit,
    pmod,
    regexp_replace,
    sha2,
    spark_partition_id,
    xxhash64,
)

from kerbside.llm.batches import map_rows
from kerbside.llm.patricia import ENTRY_BYTES, PatriciaTrie, Terminal
from kerbside.llm.tables import wrap_rows
from kerbside.operators.skew import SkewAwareLookup
from kerbside.workspace import materialize_as_files

_CANONICAL_COLUMNS = ["keep_id", "group_size", "text_sha256"]
_RESULT_SCHEMA = "member bigint, keep_id bigint, group_size bigint, text_sha256 string, part bigint, text binary"


@dataclass(frozen=True)
class TrieLimits:
    """Per-task resource limits. Neither limit affects the results."""

    # Spill threshold for a trie. Partitions are sized to half of this on average.
    trie_bytes: int = 2**27
    # Texts with more copies than this are salted into groups of about this size.
    copies: int = 256

    def __post_init__(self) -> None:
        if self.trie_bytes < 1 or self.copies < 2:
            raise ValueError("a task must have room for two copies of a text")


def normalized(text: Column) -> Column:
    """Collapse each run of ASCII whitespace to a single space, and convert null to an empty string."""
    # The pattern skips single spaces, by far the most common case, to avoid needless replacements.
    return regexp_replace(coalesce(text, lit("")), r"\s(?:\s++|(?<! ))", " ")


def find_exact_duplicates(
    documents: DataFrame, limits: TrieLimits = TrieLimits()
) -> DataFrame:
    """Return `doc_id`, the duplicate group's `keep_id` and `group_size`, `kept` and `text_sha256` per row.

    Texts are compared and hashed in `normalized` form, without trimming, and null equals an empty string.
    The smallest id in each group is kept. Every input row, even a repeated one, is counted and produces
    one output row, so rows with the same text and id are kept or dropped together. A null id is kept
    only if its group has no non-null id. Texts of any length are compared in full, empty input returns
    no rows, and other columns are ignored regardless of their names.
    """
    texts = documents.select(
        col("doc_id").cast("bigint").alias("member"),
        col("doc_id").cast("bigint").alias("keep_id"),
        lit(1).alias("group_size"),
        normalized(col("text")).cast("binary").alias("text"),
    )
    is_kept = col("member").eqNullSafe(col("keep_id")).alias("kept")
    canonical_df = _find_canonical_records(texts, limits, seed=0)
    return canonical_df.select(
        col("member").alias("doc_id"), "keep_id", "group_size", is_kept, "text_sha256"
    )


def drop_exact_duplicates(
    documents: DataFrame, limits: TrieLimits = TrieLimits()
) -> DataFrame:
    """Return the rows that `find_exact_duplicates` keeps, with their original texts."""
    duplicates = find_exact_duplicates(documents, limits).where(~col("kept"))
    duplicate_keys = duplicates.select(
        concat_ws(":", "text_sha256", "doc_id").alias("name")
    )
    join_key = concat_ws(":", sha2(normalized(col("row.text")), 256), "row.doc_id")
    rows = wrap_rows(documents).withColumn("name", join_key)
    return (
        SkewAwareLookup(duplicate_keys, ["name"])
        .join(rows, "left_anti")
        .select("row.*")
    )


def _find_canonical_records(
    texts: DataFrame, limits: TrieLimits, seed: int
) -> DataFrame:
    """Map each `member` (`group_size` copies of `text` with minimum id `keep_id`) to its canonical record."""
    deduplicate = partial(_deduplicate_partition, limits.trie_bytes)
    results = materialize_as_files(
        map_rows(_deal(texts, limits, seed), deduplicate, _RESULT_SCHEMA)
    )
    resolved = results.where(isnull("part")).select("member", *_CANONICAL_COLUMNS)
    partials = results.where(isnotnull("text")).withColumn("member", col("part"))
    if partials.isEmpty():
        return resolved
    merged = _find_canonical_records(
        partials.select(texts.columns), limits, seed + 1
    ).withColumnRenamed("member", "part")
    unresolved = results.where(isnull("group_size")).select("member", "part")
    return resolved.unionByName(
        SkewAwareLookup(merged, ["part"]).join(unresolved).drop("part")
    )


def _deal(texts: DataFrame, limits: TrieLimits, seed: int) -> DataFrame:
    """Repartition texts by length and hash, salting hot keys and flagging their rows as `is_split`."""
    key_cols = {"length": length("text"), "hash": xxhash64(lit(seed), "text")}
    keyed = texts.withColumns(key_cols)
    key_counts = materialize_as_files(keyed.groupBy(*key_cols).count())
    total_bytes = (
        key_counts.agg(F.sum(col("count") * (col("length") + ENTRY_BYTES))).first()[0]
        or 0
    )
    shuffle_partitions = int(
        texts.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    num_partitions = max(shuffle_partitions, 2 * total_bytes // limits.trie_bytes)
    salt_counts = key_counts.select(
        *key_cols, ceil(col("count") / limits.copies).alias("shares")
    )
    # Salt on the source partition too: nothing else distinguishes copies with the same or a null id.
    keyed = keyed.withColumn("origin", spark_partition_id())
    keyed = SkewAwareLookup(salt_counts.where(col("shares") > 1), list(key_cols)).join(
        keyed, "left"
    )
    salted = keyed.repartition(
        num_partitions,
        *key_cols,
        pmod(xxhash64(lit(seed), "member", "origin"), "shares"),
    )
    return salted.select(*texts.columns, isnotnull("shares").alias("is_split"))


def _deduplicate_partition(trie_bytes: int, rows: Iterator[dict]) -> Iterator[dict]:
    """Yield each member's canonical record, or a `part` id if unresolved, plus one text row per part."""
    part_ids = count(TaskContext.get().partitionId() << 36)
    for text, terminal in _aggregate_with_trie(rows, trie_bytes):
        canonical = {"keep_id": terminal.smallest_id, "group_size": terminal.copies}
        if terminal.is_partial:
            result = {"part": next(part_ids)}
            yield canonical | result | {"text": text}
        else:
            result = canonical | {"text_sha256": sha256(text).hexdigest()}
        for member in terminal.members:
            yield result | {"member": member}


def _aggregate_with_trie(
    rows: Iterator[dict], trie_bytes: int
) -> Iterator[tuple[bytes, Terminal]]:
    """Aggregate a partition's rows in a trie; entries that do not fit are emitted immediately as partial."""
    trie = PatriciaTrie()
    for row in rows:
        inserted = trie.insert(row["text"])
        terminal = inserted or Terminal()
        terminal.add(row["member"], row["keep_id"], row["group_size"])
        terminal.is_partial = row["is_split"]
        for text, spilled in (
            trie.spill(trie_bytes) if inserted else [(row["text"], terminal)]
        ):
            spilled.is_partial = True
            yield text, spilled
    yield from trie.items()
