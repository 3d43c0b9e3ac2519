"""Size-limited, class-balanced sampling of labelled rows for training classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgeline.errors import LodgelineError

MAX_CLASSES = 1000
_HASH_RANGE = 1 << 52


def balanced_sample(
    df: DataFrame, label_col: str, row_hash: Column, max_rows: int
) -> DataFrame:
    """Sample at most `max_rows` rows in a deterministic order, with a roughly equal quota per non-null label.

    `row_hash` is a 64-bit hash of the row, so the sample doesn't depend on partitioning. `df` is scanned twice.
    """
    class_sizes = dict(
        df.dropna(subset=label_col).groupBy(label_col).count().take(MAX_CLASSES + 1)
    )
    if len(class_sizes) > MAX_CLASSES:
        raise LodgelineError(
            f"'{label_col}' has over {MAX_CLASSES} values, so it can't be a class label."
        )
    if not class_sizes:
        return df.limit(0)
    class_size = F.element_at(
        F.map_from_arrays(F.lit(list(class_sizes)), F.lit(list(class_sizes.values()))),
        F.col(label_col),
    )
    expected_rank = F.pmod(row_hash, F.lit(_HASH_RANGE)) / _HASH_RANGE * class_size
    return (
        df.where(expected_rank < max_rows / len(class_sizes))
        .orderBy(expected_rank, label_col)
        .limit(max_rows)
    )
