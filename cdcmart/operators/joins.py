"""Join helpers for handling skewed keys and prefiltering large tables in selective joins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    isnull,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from cdcmart.functions.columns import alias_columns

# A Bloom filter has 2^17 to 2^22 64-bit words. At 12 keys per word, the false positive rate is about 10%.
MIN_LOG_WORDS, _MAX_LOG_WORDS = 17, 22
_ROWS_PER_WORD = 128


def aggregate_by_key(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return one row per distinct value of `keys`, with `aggregates`. Use for the lookup side of a join.

    Spark's skew join optimization applies only if both sides come directly from a shuffle, which a plain
    aggregation on the join key does not. Prepending a hash to the grouping key forces that shuffle. It also lets
    sort-based aggregates such as `max_by` compare one number instead of several strings.
    """
    hashed_df = df.withColumn("_hash", xxhash64(*keys))
    group_keys = ("_hash", *keys)
    return (
        hashed_df.groupBy(*group_keys).agg(*aggregates)
        if aggregates
        else hashed_df.select(*group_keys).distinct()
    ).drop("_hash")


def order_join_keys(keys: Sequence[str]) -> list[str]:
    """Reverse `keys`, given from store down to record, so the most selective join key comes first.

    Spark sorts on a prefix of the first key and fetches both rows on a tie. With the store first, all its rows tie.
    """
    return list(reversed(keys))


def bloom_filter_log_words(row_count: int) -> int:
    """Return log2 of the word count for a Bloom filter that stays selective for up to 10% of `row_count` rows.

    Each word is a broadcast row, so a filter with more words than keys costs as much as broadcasting the keys.
    """
    return min(
        max((row_count // _ROWS_PER_WORD).bit_length(), MIN_LOG_WORDS), _MAX_LOG_WORDS
    )


def apply_bloom_filter(
    df: DataFrame,
    keys_df: DataFrame,
    since: str | None = None,
    log_words: int = MIN_LOG_WORDS,
) -> DataFrame:
    """Return rows of `df` that match `keys_df` (null-safe), plus some false positives, without shuffling `df`.

    The keys are aggregated into a blocked Bloom filter (Putze, Sanders and Singler, 2007). It is safe to broadcast
    because it has at most 2^`log_words` narrow rows regardless of key count; more keys only raise the false
    positive rate. Rows with the same key are kept or dropped together, so groups stay complete.

    If `since` names a time column, it acts as a lower bound: rows match at or after the key's time, with null
    treated as the latest time. Old rows are then dropped even when the filter is saturated.
    """
    key_hash = xxhash64(*(column for column in keys_df.columns if column != since))
    word_index = shiftrightunsigned(key_hash, 64 - log_words)
    mask = (
        bit_mask(key_hash)
        .bitwiseOR(bit_mask(shiftright(key_hash, 6)))
        .bitwiseOR(bit_mask(shiftright(key_hash, 12)))
    )
    aggregates = {"_bits": bit_or(mask)}
    join_condition = (word_index == col("_word")) & (
        mask.bitwiseAND(col("_bits")) == mask
    )
    if since:
        aggregates["_since"] = F.min(since)
        join_condition &= isnull(since) | (col(since) >= col("_since"))
    bloom_df = keys_df.groupBy(word_index.alias("_word")).agg(
        *alias_columns(**aggregates)
    )
    return df.join(broadcast(bloom_df), join_condition, "left_semi")


def bit_mask(position: Column) -> Column:
    """Return a 64-bit mask with only the bit at `position` modulo 64 set."""
    return call_function(
        "shiftleft", lit(1).cast("bigint"), position.bitwiseAND(63).cast("int")
    )
