"""Split a backlog into consecutive, bounded batches for incremental loading or replay."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64

# Number of file names sampled to choose split points. Sampling affects boundaries but never drops rows.
_SPLIT_CANDIDATES = 1000


def split_into_file_batches(
    records: DataFrame, file_col: str, num_batches: int
) -> list[DataFrame]:
    """Split records into `num_batches` batches of whole files, ordered by file name.

    Batches have roughly equal file counts. Fewer are returned only if there are fewer files than batches.
    """
    file_name = col(file_col)
    candidates = records.select(file_name).distinct().orderBy(xxhash64(file_name))
    sampled_names = sorted(
        row[0] for row in candidates.take(max(num_batches, _SPLIT_CANDIDATES))
    )
    split_indices = sorted(
        {len(sampled_names) * n // num_batches for n in range(num_batches)} - {0}
    )
    batches = []
    for low, high in pairwise(
        [None, *[sampled_names[index] for index in split_indices], None]
    ):
        batch = records if low is None else records.where(file_name >= low)
        batches.append(batch if high is None else batch.where(file_name < high))
    return batches
