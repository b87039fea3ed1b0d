"""Document fingerprints: the smallest shingle hashes of a text (a bottom-k sketch), in built-in functions.

Sketches of parts merge into the sketch of the whole. Two sketches estimate resemblance and
containment, one estimates the number of distinct shingles; texts with at most ``SIZE`` distinct
shingles get exact answers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SIZE = 128
WIDTH = 5
WORD = r"[^\x20\x09-\x0D]+"
HASH_RANGE = float(1 << 64)


def with_sketch(docs: DataFrame, text: str, name: str, size: int = SIZE) -> DataFrame:
    """Adds ``name``: the sorted ``size`` smallest hashes of the distinct 5-word shingles of ``text``.

    Letters are lower-cased first. Fewer words than five make one shingle; null and blank texts
    have an empty sketch.
    """
    words, hashes, shingles, low = (f"{name}_{step}" for step in ("words", "hashes", "shingles", "low"))
    at = lambda i: [F.get(F.col(hashes), i + k) for k in range(WIDTH)]
    # Most of a long text's hashes are far too large for its sketch, so they are dropped unsorted.
    bound = F.lit(-HASH_RANGE / 2) + F.lit(3 * size * HASH_RANGE) / F.greatest(F.size(shingles), F.lit(3 * size))
    lowest = lambda values: F.slice(F.sort_array(values), 1, size)
    return (docs.withColumn(words, F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(WORD), F.lit(0)))
            .withColumn(hashes, F.transform(words, lambda w: F.xxhash64(w)))
            .withColumn(shingles, F.when(F.size(hashes) >= WIDTH, F.transform(
                F.sequence(F.lit(0), F.size(hashes) - WIDTH), lambda i: F.xxhash64(*at(i))))
                .when(F.size(hashes) > 0, F.array(F.xxhash64(F.lit("short"), hashes)))
                .otherwise(F.array().cast("array<bigint>")))
            .withColumn(low, F.array_distinct(F.filter(shingles, lambda h: h.cast("double") <= bound)))
            .withColumn(name, F.when(F.size(low) >= size, lowest(F.col(low))).otherwise(lowest(F.array_distinct(shingles))))
            .drop(words, hashes, shingles, low))


def merged(a: Column, b: Column, size: int = SIZE) -> Column:
    """The sketch of two parts taken together."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, size)


def resemblance(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated Jaccard similarity of the shingle sets; 1 for two empty ones."""
    both = merged(a, b, size)
    common = F.size(F.array_intersect(F.array_intersect(a, b), both))
    return F.when(F.size(both) == 0, 1.0).otherwise(common / F.greatest(F.size(both), F.lit(1)))


def distinct_shingles(a: Column, size: int = SIZE) -> Column:
    """Estimated number of distinct shingles; exact below ``size``."""
    reach = (F.element_at(a, -1).cast("double") + HASH_RANGE / 2) / HASH_RANGE
    return F.when(F.size(a) < size, F.size(a).cast("double")).otherwise((size - 1) / reach)


def containment(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated share of a's shingles that b holds too; 1 for an empty a."""
    shared = resemblance(a, b, size) * distinct_shingles(merged(a, b, size), size)
    return F.when(F.size(a) == 0, 1.0).otherwise(F.least(F.lit(1.0), shared / F.greatest(distinct_shingles(a, size), F.lit(1.0))))


def as_text(sketch: Column) -> Column:
    """The sketch as 16 hexadecimal digits for each hash."""
    return F.array_join(F.transform(sketch, lambda h: F.lpad(F.hex(h), 16, "0")), "")
