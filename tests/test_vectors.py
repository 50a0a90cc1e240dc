"""Nearest neighbours, the vector index and recommendations against scoring every pair."""

import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from broadsheet.functions import vectors
from broadsheet.operators import neighbours, radius, recommendations
from broadsheet.operators.vector_index import VectorIndex
from broadsheet.plans import readers, search, topics, topics_sql
from broadsheet.sources.catalog import load
from tests.support import (
    NOW_MS,
    assert_same_rows,
    from_epoch_ms,
    create_df,
    is_valid_embedding,
    run_sql,
    read_table_records,
    l2_normalize,
    values,
    vector,
    write_tables,
)

MEMBER_SCHEMA = {"member": "string", "vector": "array<double>"}
PROBE_SCHEMA = {"probe": "bigint", "vector": "array<double>", "depth": "bigint"}


def tables(spark, members, probes):
    member_rows = ({"member": name, "vector": point} for name, point in members.items())
    probe_rows = (
        {"probe": n, "vector": point, "depth": depth}
        for n, (point, depth) in enumerate(probes)
    )
    return create_df(spark, MEMBER_SCHEMA, member_rows), create_df(
        spark, PROBE_SCHEMA, probe_rows
    )


def compute_recall(rows, probes, members, excluded=None):
    """Check rows of (probe, rank, member, similarity), and return the share that belongs among the true best."""
    found, right = defaultdict(list), 0
    for probe, *hit in rows:
        found[probe].append(hit)
    assert set(found) <= set(probes)
    directions = l2_normalize(list(members.values()))
    for probe, (point, depth) in probes.items():
        scores = dict(zip(members, directions @ l2_normalize(point)))
        scores = {
            name: score
            for name, score in scores.items()
            if not excluded or name not in excluded[probe]
        }
        best = sorted(scores.values(), reverse=True)[:depth]
        ranks, names, similarities = (
            zip(*found[probe]) if found[probe] else ((), (), ())
        )
        assert list(ranks) == list(range(1, len(best) + 1)) and len(set(names)) == len(
            names
        )
        assert list(names) == sorted(
            names, key=lambda name: (-round(scores[name], 9), name)
        )
        assert list(similarities) == pytest.approx(
            [scores[name] for name in names], abs=1e-12
        )
        right += sum(similarity >= best[-1] - 1e-9 for similarity in similarities)
    return right / len(rows)


def load_valid_vectors(data_dir):
    return {
        row["id"]: row["embedding"]
        for row in read_table_records(data_dir, "indexed_articles")
        if is_valid_embedding(row["embedding"])
    }


def test_usable_vectors(spark):
    odd = [None, [], vector(), vector(1)[:384], [None, *vector(1)[:-1]]]
    odd += [vector(1, value) for value in (math.nan, math.inf, -math.inf)]
    members, _ = tables(
        spark,
        {**{f"odd{n}": point for n, point in enumerate(odd)}, "good": vector(-0.5)},
        [],
    )
    judged = members.select("member", vectors.is_valid_vector("vector").alias("usable"))
    assert values(judged, "member", "usable") == [
        ("good", True),
        *((f"odd{n}", False) for n in range(len(odd))),
    ]


@pytest.mark.parametrize(
    ("probe_count", "member_count"), [(10, 90), (60, 18), (50, 70)]
)
def test_exact_search_whichever_side_is_small(spark, probe_count, member_count):
    rng = np.random.default_rng(5)
    points = [vector(*rng.normal(size=6)) for _ in range(member_count)]
    members = {
        f"m{n:02d}": points[n] if n % 3 else [x * (n % 2 + 1) for x in points[0]]
        for n in range(member_count)
    }
    probes = [
        (points[n % 4] if n % 2 else vector(*rng.normal(size=6)), 1 + n * n % 200)
        for n in range(probe_count)
    ]
    member_rows, probe_rows = tables(spark, members, [(points[0], 3), *probes])
    candidates = neighbours.match(probe_rows, member_rows, block_vectors=20)
    found = values(neighbours.rank_candidates(candidates), "probe", "rank", "member")
    expected = []
    for probe, (point, depth) in enumerate([(points[0], 3), *probes]):
        order = sorted(
            members,
            key=lambda name: (
                -round(l2_normalize(members[name]) @ l2_normalize(point), 9),
                name,
            ),
        )
        expected += [(probe, rank + 1, name) for rank, name in enumerate(order[:depth])]
    assert found == expected


def test_distances_between_nearly_equal_vectors_keep_their_digits(spark):
    point = l2_normalize(np.random.default_rng(2).normal(size=768))
    members, probes = tables(
        spark, {"a": list(point + vector(3e-9)), "b": list(point)}, [(list(point), 2)]
    )
    found = neighbours.rank_candidates(
        neighbours.match(probes, members, neighbours.negated_distance)
    )
    assert values(found, "rank", "member", "score") == [
        (1, "b", 0.0),
        (2, "a", pytest.approx(-3e-9, rel=1e-6)),
    ]


@pytest.mark.parametrize("by_angle", [False, True], ids=["distance", "angle"])
def test_ruling_cells_out_loses_no_match_within_the_limit(spark, by_angle):
    rng = np.random.default_rng(8)
    stories = l2_normalize(rng.normal(size=(90, 768))) * rng.choice(
        [1, 1, 30], size=(90, 1)
    )
    points = [
        list(
            stories[n % 90] + l2_normalize(rng.normal(size=768)) * rng.uniform(0.1, 0.7)
        )
        for n in range(240)
    ]
    members = {
        **{f"m{n}": point for n, point in enumerate(points[:120])},
        "edge": vector(0.8, 0.6),
    }
    probes = [(point, 1000) for point in (*points[120:], vector(1), vector(0.8, 0.1))]
    member_rows, probe_rows = tables(spark, members, probes)
    if by_angle:
        found = radius.match_within_angle(
            probe_rows, member_rows, 0.8, block_vectors=20
        )
        in_range = (
            l2_normalize([point for point, _ in probes])
            @ l2_normalize(list(members.values())).T
            >= 0.8 - 1e-12
        )
    else:
        found = radius.match_within_distance(
            probe_rows, member_rows, 0.5, block_vectors=20
        )
        in_range = np.array(
            [
                [math.dist(p, m) <= 0.5 + 1e-12 for m in members.values()]
                for p, _ in probes
            ]
        )
    assert 20 < in_range.sum() < 150 and in_range[:, -1].any()
    assert values(found, "probe", "member") == sorted(
        (p, list(members)[m]) for p, m in np.argwhere(in_range)
    )


@pytest.fixture(scope="module")
def indexed(spark, tmp_path_factory):
    """Vectors without any stories, of which a third are copies of one."""
    rng = np.random.default_rng(11)
    members = {
        f"m{n:04d}": vector(*rng.normal(size=8)) if n % 3 else vector(1, 1)
        for n in range(1500)
    }
    probes = [
        *((vector(*rng.normal(size=8)), 10) for _ in range(60)),
        (vector(1, 1), 10),
        (vector(1, 1), 600),
    ]
    member_rows, probe_rows = tables(spark, members, probes)
    path = str(tmp_path_factory.mktemp("index"))
    VectorIndex.build(member_rows, path)
    return VectorIndex.load(spark, path), probe_rows, members, dict(enumerate(probes))


def test_index_finds_the_same_neighbours_whatever_the_batch_or_block(indexed):
    index, probe_rows, members, probes = indexed
    found, in_small_blocks, alone = (
        values(
            neighbours.rank_candidates(index.match(asked, block_vectors)),
            "probe",
            "rank",
            "member",
            "score",
        )
        for asked, block_vectors in (
            (probe_rows, 8192),
            (probe_rows, 30),
            (probe_rows.filter("probe = 0"), 8192),
        )
    )
    assert compute_recall(found, probes, members) >= 0.95
    assert_same_rows(in_small_blocks, found)
    assert_same_rows(alone, found[:10])
    assert index.visits[9] <= index.cells.count() / 2
    assert index.entries.count() == len(members)


def generate_clustered_vectors(spark, count, spread=0.02):
    """Members and probes around ``count / 20`` directions in three dimensions."""
    rng = np.random.default_rng(count)
    points = (
        np.repeat(l2_normalize(rng.normal(size=(count // 20, 3))), 20, axis=0)
        + rng.normal(size=(count, 3)) * spread
    )
    members = {f"m{n}": vector(*point) for n, point in enumerate(points)}
    return tables(spark, members, [(vector(*point), 10) for point in points[::5]])


def test_the_share_of_compared_pairs_falls_as_the_corpus_grows(spark, tmp_path):
    def share(visits, filed, probes):
        return visits.select("cell").join(filed.select("cell"), "cell").count() / (
            probes.count() * filed.count()
        )

    shares = []
    for count in (200, 3200):
        members, probes = generate_clustered_vectors(spark, count)
        index = VectorIndex.build(members, f"{tmp_path}/{count}", typical_probes=probes)
        approximate = share(
            index.route(probes).withColumn("cell", F.explode("cells")),
            index.entries,
            probes,
        )
        shares.append(
            (
                approximate,
                share(
                    *radius.find_candidate_cells(probes, members, 0.03, False), probes
                ),
            )
        )
    assert all(large < small / 2 and large < 0.06 for small, large in zip(*shares))


def test_approximate_topics(spark, data_dir):
    exact = {
        row["message_id"]: row["distance"]
        for row in run_sql(topics_sql.NEAREST_TOPICS, data_dir).to_pylist()
    }
    found = dict(
        values(
            topics.assign_nearest_topic_approximate(spark, data_dir),
            "message_id",
            "distance",
        )
    )
    assert found.keys() == exact.keys()
    assert all(
        found[key] is None or exact[key] - 1e-9 <= found[key] <= 0.5 for key in found
    )
    assert (
        np.mean(
            [
                found[key] == pytest.approx(least, abs=2e-9)
                for key, least in exact.items()
                if least
            ]
        )
        >= 0.9
    )


def test_empty_index(spark, tmp_path):
    members, probes = tables(spark, {}, [(vector(1), 5)])
    assert VectorIndex.build(members, str(tmp_path)).match(probes).isEmpty()


def test_approximate_search(spark, data_dir):
    sizes = {
        row["request_id"]: (row["embedding"], row["page_size"])
        for row in read_table_records(data_dir, "search_requests")
    }
    probes = {
        request: (point, 20 if size is None else max(0, min(size, 100)))
        for request, (point, size) in sizes.items()
        if is_valid_embedding(point)
    }
    found = values(
        search.semantic_search_approximate(spark, data_dir),
        "request_id",
        "rank",
        "id",
        "similarity",
    )
    assert compute_recall(found, probes, load_valid_vectors(data_dir)) >= 0.9


def test_related_articles(spark, data_dir):
    members = load_valid_vectors(data_dir)
    probes = {name: (point, 10) for name, point in members.items()}
    exact = recommendations.find_related_articles(
        load(spark, data_dir, "indexed_articles"), exact=True
    )
    for rows, least in ((exact, 1), (readers.related_articles(spark, data_dir), 0.9)):
        found = values(rows, "id", "rank", "related_id", "similarity")
        assert (
            compute_recall(
                found, probes, members, excluded={name: {name} for name in members}
            )
            >= least
        )


@pytest.mark.parametrize("with_index", [False, True])
def test_personalized_recommendations(spark, data_dir, with_index):
    members = load_valid_vectors(data_dir)
    read = defaultdict(set)
    for event in read_table_records(data_dir, "reader_events"):
        if event["article_id"] in members:
            read[event["user_id"]].add(event["article_id"])
    if with_index:
        rows = readers.personalized_recommendations(spark, data_dir)
    else:
        events = load(spark, data_dir, "reader_events")
        articles = load(spark, data_dir, "indexed_articles")
        rows = recommendations.recommend_personalized(events, articles, exact=True)
    probes = {
        user: (np.mean([members[name] for name in names], axis=0), 10)
        for user, names in read.items()
    }
    found = values(rows, "user_id", "rank", "id", "similarity")
    assert compute_recall(found, probes, members, excluded=read) >= (
        0.9 if with_index else 1
    )


def test_odd_readers(spark, tmp_path):
    articles = {
        "east": (vector(1), 5.0),
        "west": (vector(-1), math.inf),
        "north": (vector(0, 2), math.nan),
    }
    articles |= {"blank": (vector(), 5.0)}
    reads = {
        "torn": ["east", "west"],
        "robot": [*articles, "east"],
        "lost": [None, "gone", "blank"],
        "new": ["north"],
    }
    folder = write_tables(
        tmp_path,
        indexed_articles=[
            {"id": name, "embedding": e, "trending_score": s}
            for name, (e, s) in articles.items()
        ],
        reader_events=[
            {
                "user_id": user,
                "article_id": name,
                "event_type": "VIEW",
                "event_time": from_epoch_ms(NOW_MS),
            }
            for user, names in reads.items()
            for name in names
        ],
    )
    profiles = readers.reader_profiles(spark, folder).withColumn(
        "profile", F.slice("profile", 1, 2)
    )
    assert_same_rows(
        values(profiles, *profiles.columns),
        [
            ("torn", 2, 2, None),
            ("robot", 4, 3, [0.0, 1.0]),
            ("lost", 2, 0, None),
            ("new", 1, 1, [0.0, 1.0]),
        ],
    )
    offered = values(
        readers.personalized_recommendations(spark, folder), "user_id", "rank", "id"
    )
    assert offered == [("new", 1, "east"), ("new", 2, "west")]
    trending = values(
        readers.cold_start_recommendations(spark, folder), "user_id", "rank", "id"
    )
    assert trending == [("lost", 1, "blank"), ("lost", 2, "east")]


def compute_transitive_closure(linked):
    linked = linked | linked.T | np.eye(len(linked), dtype=bool)
    for _ in range(len(linked).bit_length()):
        linked = linked.astype(float) @ linked > 0
    return linked


@pytest.mark.parametrize("block_vectors", [300, 8192])
def test_few_links_connect_a_family_of_near_copies_and_a_chain(spark, block_vectors):
    rng = np.random.default_rng(9)
    family = l2_normalize(rng.normal(size=768)) + 0.01 * l2_normalize(
        rng.normal(size=(400, 768))
    )
    chain = [
        vector(math.cos(step / 4), math.sin(step / 4)) for step in rng.permutation(12)
    ]
    points = [*family.tolist(), *chain, *rng.normal(size=(20, 768)).tolist()]
    members, _ = tables(spark, {str(n): point for n, point in enumerate(points)}, [])
    links = np.array(
        values(
            radius.find_edges_within_angle(members, 0.8, block_vectors),
            "key_a",
            "key_b",
        ),
        dtype=int,
    )
    similar = l2_normalize(points) @ l2_normalize(points).T >= 0.8
    found = np.zeros_like(similar)
    found[tuple(links.T)] = True
    assert not (found & ~similar).any()
    assert (
        compute_transitive_closure(found) == compute_transitive_closure(similar)
    ).all()
    assert len(links) < similar.sum() / 8
