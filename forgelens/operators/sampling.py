"""Exact-size random sampling without a global sort or row numbering."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, shiftright, shiftrightunsigned, struct, xxhash64

_HASH_BITS = 60


def exact_sample(
    df: DataFrame,
    key_cols: Sequence[str],
    sample_size: int,
    seed: int,
    digit_bits: int = 12,
) -> Column:
    """Return a predicate that selects a uniform random sample of exactly ``sample_size`` rows.

    Each row's unique key is hashed with the seed, and the lowest hashes are selected. The cutoff is found
    by radix selection, one digit at a time, from histograms of at most ``2 ** digit_bits`` buckets, so the
    rows are never shuffled and a retried task selects the same ones.
    """
    if sample_size == 0:
        return lit(False)
    row_hash = shiftrightunsigned(xxhash64(lit(seed), *key_cols), 64 - _HASH_BITS)
    candidates, remaining = df.select(row_hash.alias("_draw"), *key_cols), sample_size
    for shift in range(_HASH_BITS - digit_bits, -1, -digit_bits):
        prefix = shiftright("_draw", shift)
        for bucket, count in sorted(candidates.groupBy(prefix).count().collect()):
            if remaining <= count:
                break
            remaining -= count
        else:
            raise ValueError(f"there are fewer than {sample_size} rows to choose from")
        candidates = candidates.filter(prefix == bucket)
        if count <= 2**digit_bits:
            break
    cutoff_row = candidates.orderBy("_draw", *key_cols).take(remaining)[-1]
    upper_bound = [
        lit(cutoff_row[field.name]).cast(field.dataType).alias(field.name)
        for field in candidates.schema
    ]
    return struct(row_hash.alias("_draw"), *key_cols) <= struct(*upper_bound)
