"""Tests for similarity joins and duplicate detection against brute-force pairwise comparison."""

import dataclasses
import hashlib
import itertools
import random
import re
from collections import defaultdict
from fractions import Fraction

import pytest

from broadsheet.operators.matching import (
    build_fingerprint_matcher,
    build_word_set_matcher,
)
from broadsheet.plans import duplicates, duplicates_sql
from tests.support import (
    DAY_MS,
    NOW_MS,
    assert_matches_sql,
    assert_same_rows,
    create_df,
    find_connected_components,
    values,
    write_tables,
)


def jaccard(left, right):
    return Fraction(len(left & right), len(left | right))


def generate_word_sets():
    """Generate groups of near-duplicate word sets of varying sizes from a small vocabulary, including one large group."""
    rng, word_sets = random.Random(7), set()
    vocabulary = [f"w{n}" for n in range(400)]
    for size, num_variants in [
        (20, 60),
        *((size, 8) for size in (1, 2, 3, 7, 9, 10, 19, 24, 25, 33, 40, 90, 200)),
    ]:
        words = rng.sample(vocabulary, size)
        for _ in range(num_variants):
            num_dropped, num_added = (
                rng.randint(0, size // rng.choice([4, 15]) + 1) for _ in range(2)
            )
            word_sets.add(
                frozenset(
                    rng.sample(words, max(size - num_dropped, 1))
                    + rng.sample(vocabulary, num_added)
                )
            )
    sorted_sets = sorted(word_sets, key=sorted)
    return dict(enumerate(rng.sample(sorted_sets, len(sorted_sets))))


WORD_SETS = generate_word_sets()


def make_matcher(spark, threshold, crowd):
    rows = ({"key": key, "words": sorted(words)} for key, words in WORD_SETS.items())
    word_sets_df = create_df(spark, {"key": "bigint", "words": "array<string>"}, rows)
    return dataclasses.replace(
        build_word_set_matcher(word_sets_df, float(threshold)), crowd=crowd
    )


def compute_expected_pairs(threshold):
    scored_pairs = (
        (a, b, jaccard(WORD_SETS[a], WORD_SETS[b]))
        for a, b in itertools.combinations(WORD_SETS, 2)
    )
    return [
        (a, b, float(similarity))
        for a, b, similarity in scored_pairs
        if similarity >= Fraction(threshold)
    ]


@pytest.mark.parametrize(
    ("threshold", "crowd"), [("0.55", 1000), ("0.7", 4), ("0.85", 1000), ("0.9", 4)]
)
def test_word_set_pairs_match_brute_force(spark, threshold, crowd):
    pairs_df = make_matcher(spark, threshold, crowd).pairs()
    assert_same_rows(
        values(pairs_df, "key_a", "key_b", "measure"), compute_expected_pairs(threshold)
    )


@pytest.mark.parametrize("threshold", ["0.7", "0.9"])
def test_skewed_signatures_preserve_connected_components(spark, threshold):
    members = defaultdict(set)
    for key, component in values(
        make_matcher(spark, threshold, crowd=4).components(), "key", "component"
    ):
        members[component].add(key)
    expected = find_connected_components(
        WORD_SETS,
        lambda a, b: jaccard(WORD_SETS[a], WORD_SETS[b]) >= Fraction(threshold),
    )
    assert set(map(frozenset, members.values())) == {
        group for group in expected if len(group) > 1
    }


def test_skewed_signatures_preserve_smallest_matching_key(spark):
    expected = {b: a for a, b, _ in reversed(compute_expected_pairs("0.7"))}
    assert (
        dict(
            values(
                make_matcher(spark, "0.7", crowd=4).smallest_matches(),
                "key",
                "smallest",
            )
        )
        == expected
    )


def test_rejects_unsupported_similarity_threshold(spark):
    with pytest.raises(ValueError, match="above 0.5"):
        make_matcher(spark, "0.5", 4)


def test_fingerprint_pairs_match_brute_force(spark):
    rng = random.Random(3)
    bases = [0, *(rng.getrandbits(60) for _ in range(10))]
    fingerprints = sorted(
        {
            base ^ sum(1 << bit for bit in rng.sample(range(60), n % 5))
            for base in bases
            for n in range(25)
        }
    )
    pairs_df = build_fingerprint_matcher(
        create_df(spark, {"key": "bigint"}, ({"key": key} for key in fingerprints)), 3
    ).pairs()
    hamming_distances = [
        (a, b, (a ^ b).bit_count()) for a, b in itertools.combinations(fingerprints, 2)
    ]
    assert values(pairs_df, "key_a", "key_b", "measure") == [
        pair for pair in hamming_distances if pair[2] <= 3
    ]


def make_article(article_id, text, crawl_time=NOW_MS, source="s"):
    return {
        "id": article_id,
        "title": text,
        "content": text,
        "crawl_time": crawl_time,
        "source": source,
    }


def test_simhash_matches_reference_implementation(spark, tmp_path):
    def compute_simhash(text, hash_word, num_bits):
        words = re.split(r"[ \t\n\x0b\f\r]+", text.lower())
        hashes = [
            hash_word(word) for word in words if len(word.encode("utf-16-le")) > 4
        ]
        return sum(
            1 << bit
            for bit in range(num_bits)
            if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
        )

    def polynomial_hash(word):
        code_units = memoryview(word.encode("utf-16-le")).cast("H")
        return sum(unit * 31**power for power, unit in enumerate(reversed(code_units)))

    def md5_hash(word):
        return int(hashlib.md5(word.encode()).hexdigest()[:15], 16)

    texts = [
        "",
        "a an 📰",
        "HELLO",
        "a📰 📰b 📰📰",
        "mưa lớn\tở\nmiền miền Trung!",
        "no break even",
        "extraordinarily",
    ]
    input_dir = write_tables(
        tmp_path, cleaned_articles=[make_article(text, text) for text in texts]
    )
    expected = [
        (
            t,
            (compute_simhash(t, polynomial_hash, 32) ^ 2**31) - 2**31,
            compute_simhash(t, md5_hash, 60),
        )
        for t in sorted(texts)
    ]
    assert (
        values(
            duplicates.simhash_fingerprints(spark, input_dir),
            "id",
            "simhash",
            "simhash_wide",
        )
        == expected
    )
    assert compute_simhash("HELLO", polynomial_hash, 32) == 99162322


@pytest.fixture(scope="module")
def odd_dir(tmp_path_factory):
    def make_text(start, stop):
        return " ".join(f"word{n}" for n in range(start, stop))

    articles = [
        *(make_article(f"blank{n}", blank) for n, blank in enumerate(["", "", " \t"])),
        make_article("ten", make_text(0, 10), NOW_MS - DAY_MS // 2),
        make_article("nine", make_text(0, 9).upper(), NOW_MS + DAY_MS // 2, source="t"),
        make_article("nine-too-late", make_text(1, 10), NOW_MS + DAY_MS // 2 + 1),
        make_article("seven", make_text(0, 7) + " word0"),
        *(
            make_article(f"daily{n}", "stock notice", NOW_MS + n * DAY_MS + (n == 3))
            for n in range(4)
        ),
        *(make_article(f"copy{n}", "copy", NOW_MS - n % 3) for n in range(8)),
    ]
    raw = [
        {**row, "message_id": n, "url": f"u{n % 15}", "content": None}
        for n, row in enumerate(articles)
    ]
    raw += [
        raw[3],
        {**raw[0], "message_id": 90, "url": "v", "title": None, "content": "same"},
    ]
    raw += [
        {**raw[0], "message_id": 91 + n, "url": f"w{n}", "content": c}
        for n, c in enumerate(["same", "", ""])
    ]
    return write_tables(
        tmp_path_factory.mktemp("odd"), cleaned_articles=articles, raw_articles=raw
    )


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (duplicates.similar_title_pairs, duplicates_sql.SIMILAR_TITLE_PAIRS),
        (duplicates.near_duplicate_groups, duplicates_sql.NEAR_DUPLICATE_GROUPS),
        (duplicates.dedup_url_content_title, duplicates_sql.DUPLICATE_VERDICTS),
    ],
    ids=["pairs", "groups", "verdicts"],
)
def test_queries_match_sql_for_boundaries_blanks_and_duplicates(
    spark, odd_dir, query, sql
):
    assert assert_matches_sql(query(spark, odd_dir), sql, odd_dir) > 0
