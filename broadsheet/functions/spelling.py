"""Edit distance helpers for fuzzy matching of query terms against indexed terms."""

from __future__ import annotations

from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

MAX_EDITS = 2

# Join keys are built from a prefix of this length, which bounds the number of keys without losing matches.
_KEY_LENGTH = 10


def allowed_edits(length: Column) -> Column:
    """Return the maximum edit distance for a word length: 0 up to two characters, 1 up to five, otherwise 2."""
    return F.when(length <= 2, 0).when(length <= 5, 1).otherwise(MAX_EDITS)


def with_deletion_keys(
    df: DataFrame, word_col: str, max_deletions: Column
) -> DataFrame:
    """Explode each word into one row per ``key`` formed by deleting up to ``max_deletions`` characters.

    Words within that edit distance share a key, so candidates can be found with an equi-join. Keys are not
    deduplicated.
    """
    df = df.withColumns(
        {"key": F.substring(word_col, 1, _KEY_LENGTH), "_cut": F.lit(_KEY_LENGTH + 1)}
    )
    for step in range(MAX_EDITS):
        # Each step deletes one character to the left of the previous deletion. Position 0 means no deletion.
        max_position = F.when(
            max_deletions > step,
            F.greatest(F.least(F.col("_cut") - 1, F.length("key")), F.lit(0)),
        )
        df = df.withColumn(
            "_cut", F.explode(F.sequence(F.lit(0), max_position.otherwise(0)))
        )
        df = df.withColumn(
            "key", F.expr("IF(_cut = 0, key, overlay(key, '', _cut, 1))")
        )
    return df.drop("_cut")


def count_edits(left: str, right: str, budget: int = MAX_EDITS) -> int:
    """Count insertions, deletions, substitutions and transpositions between two words, capped at ``budget + 1``."""
    prefix_length = len(commonprefix((left, right)))
    left = left[prefix_length:]
    right = right[prefix_length:]
    if not left or not right:
        return min(len(left) + len(right), budget + 1)
    if budget == 0 or abs(len(left) - len(right)) > budget:
        return budget + 1
    suffix_pairs = [(left[1:], right[1:]), (left[1:], right), (left, right[1:])]
    if len(left) > 1 and left[:2] == right[1::-1]:
        suffix_pairs.append((left[2:], right[2:]))
    return 1 + min(count_edits(*pair, budget - 1) for pair in suffix_pairs)


@F.arrow_udf(IntegerType())
def edit_distance(left: pa.Array, right: pa.Array) -> pa.Array:
    """Apply ``count_edits`` to each row. Spark's built-in ``levenshtein`` would count a transposition as two edits."""
    return pa.array(map(count_edits, left.to_pylist(), right.to_pylist()), pa.int32())
