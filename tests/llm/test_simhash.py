"""Test SimHash grouping against a brute-force pairwise comparison."""

import random

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from broadsheet.llm import queries
from broadsheet.llm.simhash import (
    find_near_duplicate_pairs,
    drop_near_duplicates,
    group_near_duplicates,
)
from tests.llm.support import (
    ascii_lower,
    split_ascii_words,
    create_corpus_df,
    check_passthrough_and_collect,
    generate_text,
    rank,
    with_edge_case_rows,
)
from tests.support import find_connected_components, records, read_table_records, values


def reference_simhash(text):
    words = split_ascii_words(ascii_lower(text))
    shingles = [
        " ".join(words[i : i + 4])
        for i in range(max(len(words) - 3, min(len(words), 1)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def compute_expected_groups(rows):
    fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    component_ids = {}
    for group in find_connected_components(
        {value for _, value in fingerprints}, lambda a, b: (a ^ b).bit_count() <= 4
    ):
        component_ids |= dict.fromkeys(
            group,
            min((doc_id for doc_id, value in fingerprints if value in group), key=rank),
        )
    return fingerprints, component_ids


@pytest.mark.parametrize(
    ("count", "distance"), [(30, 4), (900, 0), (900, 7), (900, 4), (9000, 4)]
)
def test_finds_all_pairs_within_hamming_distance(spark, count, distance):
    rng = random.Random(count)
    base_key = 2**64 - 12345
    keys = set()
    while len(keys) < min(count // 2, 600):
        keys.add(
            base_key ^ sum(1 << bit for bit in rng.sample(range(64), rng.randrange(6)))
        )
    while len(keys) < count - 1:
        random_key = rng.getrandbits(64)
        keys |= {
            random_key,
            random_key
            ^ sum(1 << 8 * byte for byte in rng.sample(range(8), rng.choice([4, 5]))),
        }
    signed_keys = np.sort(np.array(list(keys), np.uint64).view(np.int64))
    expected = {
        (key, other)
        for i, key in enumerate(signed_keys)
        for other in signed_keys[i + 1 :][
            np.bitwise_count((signed_keys[i + 1 :] ^ key).view(np.uint64)) <= distance
        ]
    }
    pairs_df = find_near_duplicate_pairs(
        spark.createDataFrame(pa.table({"key": signed_keys})), distance, part_rows=100
    )
    assert {
        tuple(sorted(row.values())) for row in records(pairs_df.distinct())
    } == expected


def test_grouping_and_deduplication_handle_edge_cases(spark):
    base_words = generate_text(1, 300).split()
    edited_texts = [
        " ".join([*base_words[:n], "Edit", *base_words[n + 1 :]])
        for n in range(0, 300, 3)
    ]
    rows = with_edge_case_rows(
        [
            *edited_texts,
            *["A b", "a\tB"] * 40,
            *(generate_text(n, n) for n in range(20, 50)),
        ]
    )
    _, component_ids = compute_expected_groups(rows)
    grouped = check_passthrough_and_collect(
        group_near_duplicates(create_corpus_df(spark, rows), part_rows=16),
        "fingerprint",
        "component_id",
    )
    assert len(grouped) == len(rows)
    for row in grouped:
        expected = reference_simhash(row["text"])
        assert (row["fingerprint"] % 2**64, row["component_id"]) == (
            expected,
            component_ids[expected],
        )
    deduplicated = check_passthrough_and_collect(
        drop_near_duplicates(create_corpus_df(spark, rows))
    )
    assert sorted(row["doc_id"] for row in deduplicated) == sorted(
        [*set(component_ids.values()), 6]
    )


def test_empty_corpus(spark):
    assert (
        group_near_duplicates(create_corpus_df(spark, [])).collect()
        == drop_near_duplicates(create_corpus_df(spark, [])).collect()
        == []
    )


def test_corpus_groups_match_reference(spark, data_dir):
    fingerprints, component_ids = compute_expected_groups(
        (row["doc_id"], row["text"])
        for row in read_table_records(data_dir, "documents")
    )
    expected = sorted(
        (doc_id, f"{value:016x}", component_ids[value])
        for doc_id, value in fingerprints
    )
    assert (
        values(
            queries.simhash_groups(spark, data_dir),
            "doc_id",
            "fingerprint",
            "component_id",
        )
        == expected
    )
