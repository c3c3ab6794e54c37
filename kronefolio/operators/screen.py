"""Pre-filter a large table against a set of keys with a Bloom filter, without shuffling the table.

Each key maps to one 64-bit word of a blocked Bloom filter, stored as a table of non-zero words. That table is
broadcast and has at most ``FILTER_WORDS`` rows regardless of key count. The false positive rate is about 1% at five
million keys and rises with more, which affects performance but never correctness.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_WORD_BITS = 20
_BITS_PER_KEY = 4

FILTER_WORDS = 1 << _WORD_BITS


def key_hash(on: Sequence[str], schema: StructType) -> Column:
    """Cast the key columns to their types in ``schema`` and hash them. Equal keys need the same type to hash equally."""
    return F.xxhash64(*(F.col(key).try_cast(schema[key].dataType) for key in on))


def split_by_bloom_filter(
    df: DataFrame, keys: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that may match ``keys`` and rows that definitely do not, using null-safe equality."""
    hashed_key = key_hash(on, df.schema)
    word_index = F.shiftrightunsigned(hashed_key, 64 - _WORD_BITS)
    bit_positions = (
        F.shiftright(hashed_key, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BITS_PER_KEY)
    )
    bits = (
        F.call_function("shiftleft", F.lit(1).cast("long"), position)
        for position in bit_positions
    )
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
    bloom_filter = F.broadcast(
        keys.groupBy(word_index.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
    )
    might_contain = (word_index == F.col("_word")) & (
        F.col("_bits").bitwiseAND(mask) == mask
    )
    return df.join(bloom_filter, might_contain, "semi"), df.join(
        bloom_filter, might_contain, "anti"
    )
