"""Split a large bucket of overlapping but dissimilar texts into candidate groups for similarity matching.

Implements the prefix and positional filters of Xiao et al. (2008). Each set's shingles are ordered
by ascending frequency. The number remaining from the first shingle two sets share bounds their
overlap, so a set's first match must be on a rare shingle, and with a set below a size limit.
Pages that differ too much outside their template share no such shingle and are never compared.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    desc,
    explode_outer,
    lit,
    row_number,
    struct,
)

from kerbside.llm.batches import offsets_of, apply_text_udf
from kerbside.llm.words import NOT_SPACE, Words
from kerbside.operators.skew import SkewAwareLookup
from kerbside.workspace import materialize_as_files


def group_by_rare_shingles(
    members: DataFrame, width: int, threshold: float
) -> DataFrame:
    """Assign each row of `node` and `payload` (text) to every `group` that may contain a similar text.

    Every similar pair shares a group. Each group is identified by the node with the smallest shingle set.
    """
    numerator, denominator = Fraction(threshold).limit_denominator().as_integer_ratio()
    members = members.select("node", "payload")
    shingles = materialize_as_files(_explode_shingles(members, width))
    shared_counts = materialize_as_files(
        shingles.groupBy("shingle").count().where(col("count") > 1)
    )

    size = col("size")
    size_limit = col("largest_partner")
    remaining = (
        row_number()
        .over(Window.partitionBy("node").orderBy(desc("count"), "shingle"))
        .cast("bigint")
    )
    limit_expr = (
        call_function("div", remaining * (numerator + denominator), lit(numerator))
        - size
    )
    prefixes = (
        SkewAwareLookup(shared_counts, ["shingle"])
        .join(shingles)
        .withColumn("largest_partner", limit_expr)
    )
    prefixes = materialize_as_files(
        prefixes.where(denominator * size_limit >= numerator * size)
    )

    size_bounds = [
        F.min(struct("size", "node")).alias("smallest"),
        F.max(size_limit).alias("largest_wanted"),
    ]
    groups = SkewAwareLookup(
        materialize_as_files(prefixes.groupBy("shingle").agg(*size_bounds)), ["shingle"]
    )
    candidates = groups.join(prefixes).where(
        (col("smallest.size") <= size_limit) & (size <= col("largest_wanted"))
    )
    assignments = materialize_as_files(
        candidates.select(col("smallest.node").alias("group"), "node").distinct()
    )
    return SkewAwareLookup(assignments, ["node"]).join(members)


def _explode_shingles(members: DataFrame, width: int) -> DataFrame:
    """Return one row per `node` and hashed `shingle`, with the `size` of the node's shingle set."""

    def hash_shingles(texts: pa.Array) -> pa.Array:
        sets = Words(texts, NOT_SPACE).shingle_sets(width)
        return pa.ListArray.from_arrays(
            offsets_of(list(map(len, sets))), np.concatenate(sets).view(np.int64)
        )

    sets = members.withColumn(
        "set",
        apply_text_udf(hash_shingles, "array<bigint>", col("payload").cast("string")),
    )
    size = F.size("set").cast("bigint").alias("size")
    return sets.select("node", size, "set").select(
        "node", "size", explode_outer("set").alias("shingle")
    )
