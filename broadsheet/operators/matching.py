"""Exact similarity self-joins over word sets and fingerprints.

Both operate on distinct values, so exact duplicates collapse to one row. Each value gets a few selective signatures
(blocking keys), built so that similar values always share one. Only values that share a signature are compared.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from broadsheet.functions.fingerprints import (
    fingerprint_signatures,
    hamming_distance,
    partition_signatures,
)
from broadsheet.functions.times import period_index
from broadsheet.operators.components import connected_components, with_component
from broadsheet.operators.joins import (
    PAIR_TILE_ROWS,
    broadcast_if_small,
    estimate_salt_buckets,
    lookup_join,
    salted_join,
)
from broadsheet.operators.ranking import top_per_group
from broadsheet.workspace import materialize, materialize_parquet

_NUM_PIVOTS = 8
_LARGE_SET_SIZE = 24
_MIN_PARTITION_SIMILARITY = Fraction(85, 100)


@dataclass(frozen=True)
class Matcher:
    """Candidate generation and verification for a similarity self-join.

    ``signatures`` has the columns ``signature``, ``key`` and a compact ``sketch``. ``may_match`` is a cheap prefilter
    on ``sketch_a`` and ``sketch_b`` with no false negatives. ``confirm`` filters candidate pairs (``key_a``, ``key_b``)
    to true matches and adds their ``measure``. A signature is skewed if more than roughly ``crowd`` keys share it.
    """

    signatures: DataFrame
    may_match: Column
    confirm: Callable[[DataFrame], DataFrame]
    crowd: int = PAIR_TILE_ROWS

    def pairs(self) -> DataFrame:
        """Return each matching pair once, with ``key_a`` < ``key_b``, and its ``measure``."""
        return self._matches(self._tiled(self.signatures).filter("key_a < key_b"))

    def components(self) -> DataFrame:
        """Return the match graph's connected components as ``key`` and ``component``, excluding unmatched keys.

        To avoid all-pairs comparison in large near-duplicate clusters, keys with a skewed signature are first compared
        with a few pivots. Keys in that signature's largest component then need no further comparison with each other.
        """
        skewed = self._crowded()
        if skewed is None:
            return connected_components(self._uncrowded_pairs())
        pivots = top_per_group(
            skewed, ["signature"], [F.xxhash64("key")], _NUM_PIVOTS
        ).drop("rank")
        edges = materialize(
            self._matches(
                lookup_join(
                    _add_side_suffix(skewed, "a"),
                    _add_side_suffix(pivots, "b"),
                    "signature",
                )
            )
        )
        assignments = with_component(skewed, connected_components(edges))
        component_sizes = assignments.groupBy("signature", "component").count()
        largest = component_sizes.groupBy("signature").agg(
            F.max(F.struct("count", "component"))["component"].alias("component")
        )
        resolved = lookup_join(assignments, largest, ["signature", "component"])
        return connected_components(edges.unionByName(self._pairs_outside(resolved)))

    def smallest_matches(self) -> DataFrame:
        """Return the ``smallest`` matching key for each ``key`` that matches a smaller one.

        A key that matches a skewed signature's minimum key has no smaller match there, so its search stops early.
        """
        skewed = self._crowded()
        if skewed is None:
            edges = self._uncrowded_pairs()
        else:
            min_keys = skewed.groupBy("signature").agg(F.min("key").alias("key_a"))
            min_key_matches = materialize(
                self.confirm(
                    lookup_join(_add_side_suffix(skewed, "b"), min_keys, "signature")
                )
            )
            other_matches = self._pairs_outside(
                min_key_matches.selectExpr("signature", "key_b AS key")
            )
            edges = other_matches.unionByName(
                min_key_matches.filter("key_a < key_b").select(*other_matches.columns)
            )
        return edges.groupBy(F.col("key_b").alias("key")).agg(
            F.min("key_a").alias("smallest")
        )

    def _crowded(self) -> DataFrame | None:
        skewed_signatures = materialize(
            estimate_salt_buckets(
                self.signatures, "signature", "key", self.crowd
            ).select("signature")
        )
        if skewed_signatures.isEmpty():
            return None
        return materialize(
            self.signatures.join(
                broadcast_if_small(skewed_signatures), "signature", "left_semi"
            )
        )

    def _uncrowded_pairs(self) -> DataFrame:
        candidates = _add_side_suffix(self.signatures, "a").join(
            _add_side_suffix(self.signatures, "b").hint("merge"), "signature"
        )
        return self._matches(candidates.filter("key_a < key_b"))

    def _pairs_outside(self, resolved: DataFrame) -> DataFrame:
        """Find matches by comparing each signature's unresolved keys with all of its keys."""
        unresolved = self.signatures.join(
            resolved.select("signature", "key"), ["signature", "key"], "left_anti"
        )
        return self._matches(self._tiled(materialize(unresolved)))

    def _tiled(self, probe_df: DataFrame) -> DataFrame:
        return salted_join(
            _add_side_suffix(probe_df, "a"),
            _add_side_suffix(self.signatures, "b"),
            "signature",
            ("key_a", "key_b"),
            self.crowd,
        )

    def _matches(self, candidates: DataFrame) -> DataFrame:
        prefiltered = candidates.filter(self.may_match).filter("key_a != key_b")
        ordered_pairs = prefiltered.selectExpr(
            "least(key_a, key_b) AS key_a", "greatest(key_a, key_b) AS key_b"
        )
        return self.confirm(ordered_pairs.distinct()).select(
            "key_a", "key_b", "measure"
        )


def _add_side_suffix(df: DataFrame, side: str) -> DataFrame:
    return df.toDF(
        *(name if name == "signature" else f"{name}_{side}" for name in df.columns)
    )


def build_fingerprint_matcher(
    fingerprints: DataFrame, max_distance: int, matching_blocks: int = 3
) -> Matcher:
    """Build a matcher for distinct fingerprints (``key``) within a Hamming distance of ``max_distance``.

    The distance is reported as ``measure``.
    """
    signature = F.explode(fingerprint_signatures("key", max_distance, matching_blocks))

    def verify_candidates(candidates: DataFrame) -> DataFrame:
        distances = candidates.withColumn(
            "measure", hamming_distance(F.col("key_a"), F.col("key_b"))
        )
        return distances.filter(F.col("measure") <= max_distance)

    return Matcher(
        fingerprints.select(
            signature.alias("signature"), "key", F.col("key").alias("sketch")
        ),
        hamming_distance(F.col("sketch_a"), F.col("sketch_b")) <= max_distance,
        verify_candidates,
    )


def hash_word_set(words: Column | str, *qualifiers: Column) -> Column:
    """Hash a sorted word set to 128 bits, so that equal sets can be grouped without shuffling their words."""
    return F.unhex(F.md5(F.concat_ws(" ", *qualifiers, words)))


def build_word_set_matcher(
    word_sets: DataFrame, threshold: float, within_ms: int | None = None
) -> Matcher:
    """Build a matcher for distinct, non-empty sets (``key``, ``words``) with Jaccard similarity >= ``threshold``.

    If ``within_ms`` is set, each row represents a set's occurrences from ``first_time`` to ``last_time`` in one
    tumbling window of that length. Two rows then match only if they have occurrences at most ``within_ms`` apart.
    """
    min_similarity = Fraction(threshold).limit_denominator(10**6)
    if not Fraction(1, 2) < min_similarity <= 1:
        raise ValueError("The similarity threshold must be above 0.5 and at most 1.")
    numerator = min_similarity.numerator
    denominator = min_similarity.denominator
    hashed = word_sets.withColumn(
        "hashes", F.expr("transform(words, word -> xxhash64(word))")
    )
    # Each word flips one of 64 bits, so the Hamming distance of two sketches is a lower bound on differing words.
    parity = "aggregate(hashes, 0L, (bits, hash) -> bits ^ shiftleft(1L, int(shiftrightunsigned(hash, 58))))"
    hashed = hashed.withColumn(
        "sketch", F.expr(f"struct(bigint(size(hashes)) AS size, {parity} AS bits)")
    )
    if min_similarity >= _MIN_PARTITION_SIMILARITY:
        word_sets = materialize_parquet(
            hashed.withColumn(
                "hashes", partition_signatures(F.col("hashes"), min_similarity)
            )
        )
        signatures = word_sets.withColumn("signature", F.explode("hashes"))
    else:
        word_sets = materialize(hashed)
        signatures = _build_prefix_signatures(word_sets.drop("words"), min_similarity)
    if within_ms is not None:
        period = period_index(F.col("first_time"), within_ms)
        signatures = signatures.withColumn(
            "slot", F.explode(F.array(period, period + 1))
        )
        signatures = signatures.withColumn("signature", F.xxhash64("signature", "slot"))

    def verify_candidates(candidates: DataFrame) -> DataFrame:
        lookup_df = word_sets.drop("hashes", "sketch").hint("merge")
        pairs = candidates.join(_add_side_suffix(lookup_df, "a"), "key_a").join(
            _add_side_suffix(lookup_df, "b"), "key_b"
        )
        if within_ms is not None:
            pairs = pairs.filter(
                f"greatest(first_time_a - last_time_b, first_time_b - last_time_a) <= {within_ms}"
            )
        pairs = pairs.withColumn(
            "common", F.expr("bigint(size(array_intersect(words_a, words_b)))")
        )
        pairs = pairs.withColumn(
            "sizes", F.expr("bigint(size(words_a)) + size(words_b)")
        )
        matches = pairs.filter(
            f"common * {denominator + numerator} >= sizes * {numerator}"
        )
        return matches.selectExpr(
            *candidates.columns, "common / (sizes - common) AS measure"
        )

    min_difference = "greatest(bit_count(sketch_a.bits ^ sketch_b.bits), abs(sketch_a.size - sketch_b.size))"
    may_match = F.expr(
        f"{min_difference} * {denominator + numerator} <= (sketch_a.size + sketch_b.size) * {denominator - numerator}"
    )
    return Matcher(
        signatures.select("signature", "key", "sketch"), may_match, verify_candidates
    )


def _build_prefix_signatures(
    word_sets: DataFrame, min_similarity: Fraction
) -> DataFrame:
    """Build signatures from each set's rarest words (prefix filtering: Bayardo et al. 2007, Wang et al. 2012).

    At threshold t, at most spare = n - ceil(t * n) of a set's n words can be missing from a match. Ordered rarest
    first, the first shared word is therefore within the first spare + 1 words, and the second within spare + 2.
    Small sets use pairs of those words as signatures, which are far more selective than single words. Large sets
    would generate too many pairs, so they use single words.
    """
    passthrough_cols = [name for name in word_sets.columns if name != "hashes"]
    occurrences = word_sets.select(*passthrough_cols, F.explode("hashes").alias("word"))
    frequencies = occurrences.groupBy("word").count().filter("count > 1")
    words_by_frequency = F.sort_array(F.collect_list(F.struct("count", "word")))["word"]
    sorted_sets = (
        lookup_join(occurrences, frequencies, "word")
        .groupBy(*passthrough_cols)
        .agg(words_by_frequency.alias("rare"))
    )
    # Words unique to one set were dropped above. They are the rarest, so each one shortens the remaining prefix.
    min_overlap = f"(sketch.size * {min_similarity.numerator} + {min_similarity.denominator - 1}) DIV {min_similarity.denominator}"
    sorted_sets = materialize(
        sorted_sets.withColumn(
            "spare", F.expr(f"int(size(rare) - {min_overlap})")
        ).filter("spare >= 0")
    )
    pairs_ending_at_n = (
        "transform(slice(rare, 1, n), word -> xxhash64(word, get(rare, n)))"
    )
    pairs = f"flatten(transform(sequence(1, spare + 1), n -> {pairs_ending_at_n}))"
    pair_signatures = (
        f"IF(sketch.size <= {int(_LARGE_SET_SIZE / min_similarity)}, {pairs}, array())"
    )
    word_signatures = (
        f"IF(sketch.size > {_LARGE_SET_SIZE}, slice(rare, 1, spare + 1), array())"
    )
    return sorted_sets.withColumn(
        "signature", F.explode(F.expr(f"concat({pair_signatures}, {word_signatures})"))
    )


def expand_to_member_pairs(
    members: DataFrame, matches: DataFrame, exact_match_measure: float
) -> DataFrame:
    """Expand key-level matches into pairs of members, where each member has a ``key`` and a unique ``id``.

    Members with the same key are also paired. Each pair appears once, with its ``measure`` and the member rows in
    the structs ``a`` and ``b``, where ``a`` has the smaller id. The cost is proportional to the output size.
    """
    member_struct = F.struct(*(name for name in members.columns if name != "key"))
    duplicate_keys = members.groupBy("key").count().filter("count > 1")
    edges = materialize(
        matches.union(duplicate_keys.select("key", "key", F.lit(exact_match_measure)))
    )
    left = members.select(
        F.col("key").alias("key_a"), F.col("id").alias("id_a"), member_struct.alias("a")
    )
    right = members.select(
        F.col("key").alias("key_b"), F.col("id").alias("id_b"), member_struct.alias("b")
    )
    pairs = salted_join(
        left.join(broadcast_if_small(edges), "key_a"), right, "key_b", ("id_a", "id_b")
    )
    pairs = pairs.filter("key_a != key_b OR id_a < id_b")
    return pairs.selectExpr(
        "IF(id_a < id_b, a, b) AS a", "IF(id_a < id_b, b, a) AS b", "measure"
    )
