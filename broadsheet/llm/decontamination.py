"""Finding benchmark passages in training texts by spaced seeds, with built-in functions only."""

from __future__ import annotations

import itertools
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from broadsheet.llm.corpus import (
    ROW_KEY,
    select_keyed_text,
    terms,
    text_or_empty,
    with_annotations,
    anti_join_on_row_key,
)
from broadsheet.workspace import materialize


@dataclass(frozen=True)
class OverlapRule:
    """What counts as an overlap, and the masks that find it.

    A text overlaps an item if, in ``span`` words laid side by side, all but ``substitutions`` are equal. By default
    that is 13 of 16, which includes every shared run of 13. A shorter item is compared whole, and may have one
    substitution fewer for every three words or part that it lacks. An item under ``min_words`` may have none: it
    overlaps every text that holds its words in a row, even if that is one common word.

    A mask hashes the words at its ones and ignores those at its zeros. The masks must leave no way to place the
    substitutions that spoils them all (Kucherov et al. 2005), so that no overlap is missed.
    """

    span: int = 16
    substitutions: int = 3
    min_words: int = 8
    masks: tuple[str, ...] = ("111111", "1101111", "101010111")

    def __post_init__(self) -> None:
        if not 0 < self.min_words <= self.span <= 32:
            raise ValueError(
                "The span must lie between the least number of words and 32."
            )
        if not all(
            set(mask) <= set("01") and mask[:1] == mask[-1:] == "1"
            for mask in self.masks
        ):
            raise ValueError(
                "A mask is made of ones and zeros, with a one at each end."
            )
        for length in range(self.min_words, self.span + 1):
            placed = [
                int(mask, 2) << shift
                for mask in self.masks
                for shift in range(length - len(mask) + 1)
            ]
            for spoiled in itertools.combinations(
                [1 << k for k in range(length)], length - self.needed(length)
            ):
                if all(mask & sum(spoiled) for mask in placed):
                    raise ValueError(
                        f"The masks would miss some overlaps of {length} words."
                    )

    def needed(self, length: int) -> int:
        """How many words must be equal for an item of ``length`` words."""
        if length < self.min_words:
            return length
        length = min(length, self.span)
        return length - max(0, self.substitutions - (self.span - length + 2) // 3)

    @property
    def before(self) -> int:
        """How far before a seed a span that holds it can begin."""
        return self.span - min(map(len, self.masks))


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: OverlapRule | None = None,
    screen_cells: int = 1 << 21,
) -> DataFrame:
    """A row per document and ``item_id`` that overlap, with the most equal words in one span as ``matched``.

    The corpus is hashed where it lies, against a bit table of the benchmark's seeds that never has more than
    ``screen_cells`` rows. Only seeds that pass are shuffled, with the few words around them, to be joined to the
    benchmark's and verified. A larger benchmark lets more pass and changes no result.
    """
    rule = rule or OverlapRule()
    needed = F.lit([rule.needed(length) for length in range(rule.span + 1)])
    around = f"slice(padded, position + 1, {rule.before + rule.span})"

    items = benchmark.select("item_id", text_or_empty().alias("text"))
    masks = (*rule.masks, *_whole_item_masks(items, rule))
    tests = _explode_seeds(items, masks, rule.before).filter(
        "size(tokens) >= position + width"
    )
    tests = tests.filter(f"mask < {len(rule.masks)} OR size(tokens) = width")
    tests = tests.withColumn(
        "needed", needed[F.least(F.size("tokens"), F.lit(rule.span))]
    )
    tests = materialize(
        tests.selectExpr(
            "seed", "item_id", "needed", f"{around} AS expected"
        ).distinct()
    )

    cell = f"(shiftright(seed, 32) & {(1 << min(screen_cells // 2, tests.count()).bit_length()) - 1})"
    bits = f"({' | '.join(f'shiftleft(1L, int(shiftright(seed, {6 * k}) & 63))' for k in range(4))})"
    screen = tests.groupBy(F.expr(cell).alias("cell")).agg(
        F.expr(f"bit_or({bits}) AS bits")
    )
    passes = F.expr(f"{cell} = cell AND {bits} & ~bits = 0")
    screened = _explode_seeds(select_keyed_text(docs), masks, rule.before).join(
        F.broadcast(screen), passes
    )
    hits = screened.selectExpr(*ROW_KEY, "seed", f"{around} AS found").join(
        tests, "seed"
    )

    places = range(rule.before + rule.span)
    equal = " | ".join(
        f"if(get(found, {k}) = get(expected, {k}), {1 << k}L, 0L)" for k in places
    )
    in_spans = ", ".join(
        f"bit_count(equal & {((1 << rule.span) - 1) << k}L)"
        for k in range(rule.before + 1)
    )
    compared = hits.selectExpr(*ROW_KEY, "item_id", "needed", f"{equal} AS equal")
    best = compared.groupBy(*ROW_KEY, "item_id", "needed").agg(
        F.expr(f"max(greatest(0, {in_spans})) AS matched")
    )
    return best.filter("matched >= needed").drop("needed")


def _whole_item_masks(items: DataFrame, rule: OverlapRule) -> list[str]:
    """A mask without zeros for each length of item that is too short for all of the rule's masks."""
    lengths = items.select(F.size(terms(F.col("text"))).alias("length"))
    too_short = lengths.filter(
        F.col("length").between(1, min(map(len, rule.masks)) - 1)
    )
    return sorted("1" * row["length"] for row in too_short.distinct().collect())


def _explode_seeds(texts: DataFrame, masks: tuple[str, ...], before: int) -> DataFrame:
    """Replace ``text`` by its hashed ``tokens``, with a row for the ``seed`` of each mask at each ``position``.

    ``padded`` has the tokens after enough nulls for every position to have its surroundings. The code generated for
    this runs once per word and must stay short enough for the JVM to optimise, so each token is fetched only once.
    """
    kept = (
        [
            f"shiftleft(token_{k}, {5 * k % 33})"
            for k, bit in enumerate(mask)
            if bit == "1"
        ]
        for mask in masks
    )
    seeds = ", ".join(
        f"xxhash64({number} ^ {' ^ '.join(tokens)})"
        for number, tokens in enumerate(kept)
    )
    ahead = range(max(map(len, masks)))
    hashed = texts.withColumn(
        "tokens", F.transform(terms(F.col("text")), lambda word: F.hash(word))
    ).drop("text")
    padded = hashed.selectExpr(
        "*", f"array_repeat(int(NULL), {before}) || tokens AS padded"
    )
    placed = padded.selectExpr("*", "posexplode_outer(tokens) AS (position, token)")
    fetched = placed.selectExpr(
        "*", *(f"coalesce(get(tokens, position + {k}), 0L) AS token_{k}" for k in ahead)
    )
    seeded = fetched.selectExpr("*", f"posexplode(array({seeds})) AS (mask, seed)")
    return seeded.withColumn(
        "width", F.lit([len(mask) for mask in masks])[F.col("mask")]
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule | None = None
) -> DataFrame:
    """Add whether each document is ``contaminated``, by how many items (``n_items``), and the best ``matched``.

    ``benchmark`` has ``item_id`` and ``text``. Case, punctuation and white space do not matter. Null and empty texts
    on either side match nothing, and neither does an empty benchmark. Items that share an id, or have none, count as
    one. For long texts, repeated rows, other columns and empty tables see ``corpus``.
    """
    per_item = (
        find_overlaps(docs, benchmark, rule)
        .groupBy(*ROW_KEY, "item_id")
        .agg(F.max("matched").alias("matched"))
    )
    findings = per_item.groupBy(*ROW_KEY).agg(
        F.lit(True).alias("contaminated"),
        F.count("*").alias("n_items"),
        F.max("matched").alias("matched"),
    )
    return with_annotations(
        docs, findings, {"contaminated": False, "n_items": 0, "matched": 0}
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule | None = None
) -> DataFrame:
    """The documents that ``flag_contaminated`` would not flag, unchanged."""
    return anti_join_on_row_key(docs, find_overlaps(docs, benchmark, rule))
