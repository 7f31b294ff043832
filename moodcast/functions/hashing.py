"""Hash-based features and deterministic splits.

``term_bucket`` maps a word to one of ``n`` buckets with Spark's built-in
``hash``: 32-bit Murmur3 (x86) with seed 42 over the UTF-8 bytes, in the
variant that mixes every tail byte, sign-extended, as a block of its own.
That is the hasher the scorer's feature space is defined with.  The bucket
is the hash modulo ``n``, taken non-negative.

``split_fraction`` turns a key into a number in [0, 1) from the first four
bytes of an MD5 digest, so train/test splits depend only on the key and the
seed, never on partitioning or row order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Names of the two word hashers; a saved model records the one it was built with.
MURMUR3 = "murmur3_x86_32_seed42_bytewise_tail"
MD5 = "md5_first4_bytes_big_endian"
HASHER_NAME = MURMUR3
HASHERS = (MURMUR3, MD5)
NUM_BUCKETS = 1000


def term_bucket(word: Column, num_buckets: int = NUM_BUCKETS, hasher: str = HASHER_NAME) -> Column:
    """Bucket of a word: its hash modulo ``num_buckets``, taken non-negative.

    ``MD5`` reads the first four bytes of the word's MD5 digest as an
    unsigned integer, which other engines reproduce with their ``md5``.
    """
    if hasher == MURMUR3:
        return F.pmod(F.hash(word), F.lit(num_buckets))
    if hasher == MD5:
        first4 = F.conv(F.substring(F.md5(word), 1, 8), 16, 10).cast("long")
        return F.pmod(first4, F.lit(num_buckets)).cast("int")
    raise ValueError(f"unknown hasher {hasher!r}; known: {HASHERS}")


def token_buckets(tokens: Column, num_buckets: int = NUM_BUCKETS, hasher: str = HASHER_NAME) -> Column:
    """Bucket of every token of an array, order and repeats kept."""
    return F.transform(tokens, lambda w: term_bucket(w, num_buckets, hasher))


def split_fraction(seed: int | str, key: Column) -> Column:
    """First 4 bytes of MD5('<seed>:<key>') as an unsigned integer over 2^32."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(4294967296.0)
