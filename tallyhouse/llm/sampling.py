"""Deterministic sampling, the held-out split, and size-limited samples for classifier training."""

from __future__ import annotations

from collections.abc import Hashable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    count,
    crc32,
    create_map,
    greatest,
    length,
    lit,
    row_number,
    shiftrightunsigned,
    substring,
    xxhash64,
)

MAX_CLASSES = 1000


class ClassSample(NamedTuple):
    """UTF-8 texts sampled from one class, and the class's row count before sampling."""

    texts: list[bytes]
    population: int


def uniform(*columns: Column | str) -> Column:
    """Hash the columns to a deterministic pseudorandom value in [0, 1)."""
    return shiftrightunsigned(xxhash64(*columns), 11) / float(1 << 53)


def held_out(id_col: str = "doc_id") -> Column:
    """Return whether a document is in the 20% held-out split, or null if its ID is null."""
    return crc32(col(id_col).cast("string").cast("binary")) % 5 == 0


def sample_texts_by_label(
    examples: DataFrame, label_col: str, max_per_class: int, excerpt_chars: int
) -> dict[Hashable, ClassSample]:
    """Sample up to ``max_per_class`` distinct texts per label, in a reproducible random order.

    Long texts are cropped to ``excerpt_chars`` characters at a random offset. Rows with a null
    label or a null or empty text are skipped. Raises ``ValueError`` if there are more than
    ``MAX_CLASSES`` labels.
    """
    examples = examples.select("text", col(label_col).alias("label")).filter(
        col("label").isNotNull() & (col("text") != "")
    )
    class_counts_df = examples.groupBy("label").agg(
        count("*"), approx_count_distinct("text")
    )
    class_counts = class_counts_df.orderBy("label").limit(MAX_CLASSES + 1).collect()
    if len(class_counts) > MAX_CLASSES:
        raise ValueError(f"{label_col} has more than {MAX_CLASSES} values")
    if not class_counts:
        return {}

    # Downsample each class to about twice the target size so the window only ranks a few rows.
    fractions = create_map(
        *(
            lit(item)
            for label, _, n_texts in class_counts
            for item in (label, 2 * max_per_class / n_texts)
        )
    )
    max_offset = greatest(length("text") - excerpt_chars, lit(0))
    excerpt_start = (uniform("text", "label") * (max_offset + 1)).cast("int") + 1
    sampled_df = (
        examples.withColumn("draw", uniform("text"))
        .filter(col("draw") < fractions[col("label")])
        .select(
            "label",
            "draw",
            substring("text", excerpt_start, excerpt_chars).alias("text"),
        )
        .distinct()
        .withColumn(
            "turn", row_number().over(Window.partitionBy("label").orderBy("draw"))
        )
        .filter(col("turn") <= max_per_class)
        .select("label", "turn", col("text").cast("binary"))
    )
    samples = {label: ClassSample([], n_rows) for label, n_rows, _ in class_counts}
    for label, _, text in sorted(sampled_df.collect()):
        samples[label].texts.append(bytes(text))
    return {label: sample for label, sample in samples.items() if sample.texts}
