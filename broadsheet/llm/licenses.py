"""Detect licence notices with a positional index of their rarest words, using only built-in Spark functions."""

from __future__ import annotations

import json
import math
import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from broadsheet.llm.corpus import (
    ROW_KEY,
    index_range,
    select_keyed_text,
    lower_ascii,
    matches,
    with_annotations,
)
from broadsheet.llm.license_templates import TEMPLATES, LicenseTemplate
from broadsheet.operators.barriers import with_column_barrier

# Matches runs of ASCII letters, digits and non-ASCII characters. A-Z must be lowercased first.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_POSTING_FIELDS = "word: string, offset: long, template: int, reach: long, width: long"
_RULE_FIELDS = (
    "template: int, label: string, anchors: int, lead: array<string>, others: array<string>, "
    "weights: array<struct<word: string, idf: double>>"
)


def template_words(text: str) -> list[str]:
    """Tokenize template text using the same rules as for documents."""
    return re.findall(WORD, text.encode().lower().decode())


def scan_licenses(
    docs: DataFrame, templates: Sequence[LicenseTemplate] = TEMPLATES, anchors: int = 2
) -> DataFrame:
    """Add ``n_words`` and ``notices``, an array of (start, label, phrase, score) structs sorted by position.

    Each template is indexed by the ``anchors`` words of its first key phrase that are rarest in the corpus. A position
    is a candidate if all anchor words occur at their expected offsets. It is confirmed as a notice if the entire first
    ``phrase`` matches at the zero-based word index ``start`` and the other key phrases occur within one template
    length of it. All such matches are found. The score, at most 1, is the IDF-weighted fraction of the template's
    words present in that passage.

    Matching ignores case, punctuation and line breaks. Null or empty text has no words and no notices. Overlapping
    notices are all returned. See ``corpus`` for handling of long texts, duplicate rows, extra columns and empty tables.
    """
    if anchors < 1 or not templates:
        raise ValueError("A scan needs at least one template and one anchor for each.")
    if not all(
        template.key_phrases and all(map(template_words, template.key_phrases))
        for template in templates
    ):
        raise ValueError("Every template needs key phrases that hold words.")
    tokenized = with_column_barrier(
        select_keyed_text(docs), "words", matches(lower_ascii(F.col("text")), WORD)
    ).drop("text")
    idf = compute_idf(
        tokenized,
        sorted({word for template in templates for word in _all_words(template)}),
    )
    postings, rules = _build_template_index(templates, idf, anchors)

    occurrences = _find_anchor_occurrences(
        tokenized,
        {row["word"] for row in postings},
        2 * max(row["reach"] for row in postings),
    )
    candidates = _intersect_postings(
        occurrences, _template_table(docs.sparkSession, postings, _POSTING_FIELDS)
    )
    candidates_with_rules = candidates.join(
        _template_table(docs.sparkSession, rules, _RULE_FIELDS), "template", "left"
    )
    annotations = candidates_with_rules.groupBy(*ROW_KEY).agg(
        F.max("n_words").alias("n_words"),
        F.sort_array(F.collect_list(_verified_notice())).alias("notices"),
    )
    return with_annotations(docs, annotations)


def label_list(notices: Column) -> Column:
    """Return the distinct notice labels as a sorted, comma-separated string."""
    return F.array_join(F.sort_array(F.array_distinct(notices["label"])), ",")


def compute_idf(tokenized: DataFrame, vocabulary: Sequence[str]) -> dict[str, float]:
    """Compute the smoothed IDF of each vocabulary word over the ``words`` column."""
    matched_words = F.array_distinct(
        F.filter("words", lambda word: word.isin(*vocabulary))
    )
    # Append an empty-string sentinel to every document so the same aggregation also counts the documents.
    doc_freqs = dict(
        tokenized.select(F.explode(F.array_append(matched_words, "")).alias("word"))
        .groupBy("word")
        .count()
        .collect()
    )
    return {
        word: 1 + math.log((1 + doc_freqs.get("", 0)) / (1 + doc_freqs.get(word, 0)))
        for word in vocabulary
    }


def _all_words(template: LicenseTemplate) -> list[str]:
    return template_words(" ".join([template.wording, *template.key_phrases]))


def _build_template_index(
    templates: Sequence[LicenseTemplate], idf: Mapping[str, float], anchors: int
) -> tuple[list[dict], list[dict]]:
    """Build the anchor word postings and the verification rule for each template."""
    postings, rules = [], []
    for template_id, template in enumerate(templates):
        first_phrase, *other_phrases = map(template_words, template.key_phrases)
        anchor_offsets = sorted(
            range(len(first_phrase)), key=lambda offset: -idf[first_phrase[offset]]
        )[:anchors]
        words = _all_words(template)
        common_fields = {
            "template": template_id,
            "reach": len(words),
            "width": len(first_phrase),
        }
        postings += [
            {"word": first_phrase[offset], "offset": offset, **common_fields}
            for offset in anchor_offsets
        ]
        rules.append(
            {
                "template": template_id,
                "label": template.label,
                "anchors": len(anchor_offsets),
                "lead": first_phrase,
                "others": [f" {' '.join(phrase)} " for phrase in other_phrases],
                "weights": [
                    {"word": word, "idf": idf[word]} for word in sorted(set(words))
                ],
            }
        )
    return postings, rules


def _template_table(spark: SparkSession, rows: list[dict], fields: str) -> DataFrame:
    """Create a broadcast lookup table. Its size depends only on the templates, not on the corpus."""
    parsed = F.from_json(F.lit(json.dumps(rows)), f"array<struct<{fields}>>")
    return F.broadcast(spark.range(1, numPartitions=1).select(F.inline(parsed)))


def _find_anchor_occurrences(
    tokenized: DataFrame, anchor_words: set[str], radius: int
) -> DataFrame:
    """Return one row per anchor occurrence with its context window, or a null-padded row if a document has none."""
    words = F.col("words")

    def build_occurrence(position: Column) -> Column:
        context_start = F.greatest(position - radius, F.lit(0))
        context = F.slice(words, context_start + 1, 2 * radius + 1)
        return F.struct(
            position.alias("position"),
            words[position].alias("word"),
            context_start.alias("origin"),
            context.alias("around"),
        )

    positions = F.filter(
        index_range(F.size(words)),
        lambda position: words[position].isin(*sorted(anchor_words)),
    )
    n_words = F.size(words).cast("long").alias("n_words")
    occurrences = tokenized.select(
        *ROW_KEY, n_words, F.transform(positions, build_occurrence).alias("sightings")
    )
    return occurrences.select(*ROW_KEY, "n_words", F.inline_outer("sightings"))


def _intersect_postings(occurrences: DataFrame, postings: DataFrame) -> DataFrame:
    """Collect the matching anchor offsets and surrounding passage for each template and candidate start position."""
    candidates = occurrences.join(postings, "word", "left").withColumn(
        "start", F.expr("position - offset")
    )
    candidates = candidates.withColumn("before", F.least("start", "reach"))
    passage = F.expr(
        "slice(around, int(start - before - origin + 1), int(before + width + reach))"
    )
    return candidates.groupBy(*ROW_KEY, "n_words", "template", "start", "before").agg(
        F.collect_set("offset").alias("agreeing"), F.first(passage).alias("passage")
    )


def _verified_notice() -> Column:
    """Return a notice struct for a candidate, or null if an anchor or key phrase is missing."""
    passage_text = F.expr("' ' || array_join(passage, ' ') || ' '")
    first_phrase_matches = F.expr(
        "slice(passage, int(greatest(before, 0) + 1), size(lead)) = lead"
    )
    is_match = F.expr("start >= 0 AND size(agreeing) = anchors") & first_phrase_matches
    is_match &= F.forall("others", lambda phrase: passage_text.contains(phrase))

    def sum_idf(entries: Column) -> Column:
        return F.aggregate(
            entries, F.lit(0.0), lambda total, entry: total + entry["idf"]
        )

    matched_weights = F.filter(
        "weights", lambda entry: F.array_contains("passage", entry["word"])
    )
    score = (sum_idf(matched_weights) / sum_idf(F.col("weights"))).alias("score")
    return F.when(
        is_match,
        F.struct("start", "label", F.array_join("lead", " ").alias("phrase"), score),
    )
