"""Bloom filter for pruning unmatched rows before a join's shuffle.

This is a blocked Bloom filter (Putze et al., 2007) stored as a table: each hash selects one 64-bit
word and sets a few bits in it. Only non-zero words are stored, so the broadcast is small when there
are few hashes.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Caps the broadcast size. With 30 million hashes, the false-positive rate is about 3%.
BLOOM_FILTER_WORDS = 1 << 22
BITS_PER_HASH = 3


def apply_bloom_filter(
    probe_df: DataFrame,
    build_df: DataFrame,
    hash_col: str,
    words: int = BLOOM_FILTER_WORDS,
) -> DataFrame:
    """Keep ``probe_df`` rows whose 64-bit ``hash_col`` is in ``build_df``, plus false positives."""
    word_index = F.pmod(hash_col, F.lit(words))
    bit_positions = (
        F.shiftrightunsigned(hash_col, 58 - 6 * i) % 64 for i in range(BITS_PER_HASH)
    )
    bits = (
        F.call_function("shiftleft", F.lit(1).cast("long"), pos.cast("int"))
        for pos in bit_positions
    )
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
    bloom_filter = F.broadcast(
        build_df.groupBy(word_index.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
    )
    might_contain = (word_index == F.col("_word")) & (
        F.col("_bits").bitwiseAND(mask) == mask
    )
    # With an inner join here, Spark would move a later semi join ahead of it and shuffle all rows.
    return probe_df.join(bloom_filter, might_contain, "semi")
