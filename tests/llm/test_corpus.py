"""Tests for term tokenization against a character-by-character reference implementation."""

import itertools
import random
import unicodedata

from pyspark.sql import functions as F

from broadsheet.llm.corpus import terms
from tests.llm.support import create_corpus_df

UNSPACED_SCRIPT_RANGES = (
    range(0x0E00, 0x0E80),
    range(0x3040, 0x3100),
    range(0x3400, 0xA000),
)


def reference_tokenize(text):
    def classify_char(char):
        if any(ord(char) in block for block in UNSPACED_SCRIPT_RANGES):
            return "alone"
        return "joined" if unicodedata.category(char)[0] in "LNM" else "gap"

    for char_class, chars in itertools.groupby(text.lower(), classify_char):
        if char_class == "alone":
            yield from chars
        elif char_class == "joined":
            yield "".join(chars)


def test_tokenizes_mixed_scripts_and_very_long_words(spark):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices("aZ09éÖßя٣\u0301漢かไ😀 _-\n\x00", k=60))
        for _ in range(200)
    ]
    texts += ["", "aé" * 200_000, "a" * 200_000 + "漢" + "é" * 200_000]
    terms_df = create_corpus_df(spark, enumerate(texts)).select(
        "doc_id", terms(F.col("text"))
    )
    assert dict(terms_df.collect()) == {
        doc_id: list(reference_tokenize(text)) for doc_id, text in enumerate(texts)
    }
