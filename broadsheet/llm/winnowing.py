"""Document fingerprints by winnowing (Schleimer et al. 2003), as column expressions of built-in functions.

A fingerprint is an array of structs of ``position`` and ``hash``. It is computed inside its row, in time linear in
the text, so there is no shuffle, and repeated rows, other columns and empty tables need no care.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column
from pyspark.sql import functions as F

from broadsheet.llm.corpus import index_range, let, matches, terms, window_count

# Appending to an array copies it, so the rolling hash starts afresh after this many steps.
_RUN_LENGTH = 12
_CHARACTER_GRAM, _CHARACTER_WINDOW = 3, 2


def winnow(text: Column, gram: int = 4, window: int = 8) -> Column:
    """The fingerprint of a text: the least hash of every ``window`` consecutive runs of ``gram`` words.

    Two texts that share ``gram + window - 1`` consecutive words share a hash, and its positions, in words from 0,
    lie in that passage. Case, punctuation and white space do not matter.

    Words that fill at most one window give a single hash, which cannot show that a part is shared. Ahead of it, such
    a text also gets the winnowed character grams of its words joined by spaces or, without words, of all its visible
    characters. Their positions are negative and count those characters from the end. A null or blank text gets none.
    """
    if not 0 < gram < 64 or window < 1:
        raise ValueError("A gram has 1 to 63 words, and a window at least one gram.")
    text = F.coalesce(text, F.lit(""))

    def fingerprint(words: Column) -> Column:
        visible = F.regexp_replace(F.lower(text), r"(?U)\s+", "")
        spelled = F.when(F.size(words) > 0, F.array_join(words, " ")).otherwise(visible)
        finer = F.when(
            F.size(words) < gram + window, _winnow_characters(spelled)
        ).otherwise(F.array())
        return F.concat(finer, _winnow_units(words, gram, window))

    return let(terms(text), fingerprint)


def _winnow_units(units: Column, gram: int, window: int) -> Column:
    tokens = F.transform(units, lambda unit: F.xxhash64(unit))
    return let(
        let(tokens, lambda hashed: rolling_hashes(hashed, gram)),
        lambda hashes: window_minima(hashes, window),
    )


def _winnow_characters(text: Column) -> Column:
    def from_the_end(characters: Column) -> Column:
        entries = _winnow_units(characters, _CHARACTER_GRAM, _CHARACTER_WINDOW)
        return F.transform(
            entries,
            lambda entry: entry.withField(
                "position", entry["position"] - F.size(characters)
            ),
        )

    return let(matches(text, "(?s)."), from_the_end)


def _rotate_left(value: Column, bits: int) -> Column:
    return (
        F.shiftleft(value, bits).bitwiseOR(F.shiftrightunsigned(value, 64 - bits))
        if bits
        else value
    )


def _xor(*values: Column) -> Column:
    return functools.reduce(lambda left, right: left.bitwiseXOR(right), values)


def rolling_hashes(tokens: Column, gram: int) -> Column:
    """The cyclic-polynomial hash of every ``gram`` consecutive 64-bit tokens, each derived from the one before."""
    count = window_count(F.size(tokens), gram)

    def roll(hashes: Column, start: Column) -> Column:
        leaving = _rotate_left(tokens[start - 1], gram)
        entering = tokens[start + (gram - 1)]
        return F.array_append(
            hashes, _xor(_rotate_left(F.element_at(hashes, -1), 1), leaving, entering)
        )

    def run(number: Column) -> Column:
        first = number * _RUN_LENGTH
        afresh = _xor(
            *(
                _rotate_left(
                    F.coalesce(F.get(tokens, first + k), F.lit(0)), gram - 1 - k
                )
                for k in range(gram)
            )
        )
        later = F.slice(
            F.sequence(first, F.least(first + _RUN_LENGTH, count) - 1), 2, _RUN_LENGTH
        )
        return F.aggregate(later, F.array(afresh).cast("array<long>"), roll)

    return F.flatten(
        F.transform(index_range(F.ceil(count / _RUN_LENGTH).cast("int")), run)
    )


def window_minima(hashes: Column, window: int) -> Column:
    """The least hash of each window, the rightmost of equal ones, with its position; none is listed twice."""

    def rightmost_least(start: Column) -> Column:
        backwards = F.reverse(F.slice(hashes, start + 1, window))
        return let(
            backwards,
            lambda held: start
            + F.size(held)
            - F.array_position(held, F.array_min(held)).cast("int"),
        )

    chosen = F.array_distinct(
        F.transform(index_range(window_count(F.size(hashes), window)), rightmost_least)
    )
    return F.transform(
        chosen,
        lambda position: F.struct(
            position.alias("position"), hashes[position].alias("hash")
        ),
    )


def fingerprint_similarity(first: Column, second: Column) -> Column:
    """The Jaccard similarity of two fingerprints' hashes; two empty ones are alike.

    Character grams are left out against a text that is too long to have any, as it could not share them.
    """

    def comparable(own: Column, other: Column) -> Column:
        is_finer = (F.get(own, 0)["position"] < 0) & (F.get(other, 0)["position"] >= 0)
        return F.when(
            is_finer, F.filter(own, lambda entry: entry["position"] >= 0)
        ).otherwise(own)["hash"]

    hashes = comparable(first, second), comparable(second, first)
    return F.coalesce(
        F.try_divide(
            F.size(F.array_intersect(*hashes)), F.size(F.array_union(*hashes))
        ),
        F.lit(1.0),
    )


def shared_positions(first: Column, second: Column) -> Column:
    """Where two texts match: for each shared hash, its earliest position in the ``first`` and in the ``second``.

    Each hash is searched for, so this is meant for pairs that ``likeness`` has singled out.
    """

    def earliest(fingerprint: Column, value: Column) -> Column:
        return fingerprint[
            (F.array_position(fingerprint["hash"], value) - 1).cast("int")
        ]["position"]

    return F.transform(
        F.array_intersect(first["hash"], second["hash"]),
        lambda value: F.struct(
            earliest(first, value).alias("first"),
            earliest(second, value).alias("second"),
        ),
    )


def format_fingerprint(fingerprint: Column) -> Column:
    """A fingerprint as entries ``position:HASH``, with the hash in hexadecimal, joined by spaces."""
    entries = F.transform(
        fingerprint,
        lambda entry: F.concat_ws(":", entry["position"], F.hex(entry["hash"])),
    )
    return F.array_join(entries, " ")
