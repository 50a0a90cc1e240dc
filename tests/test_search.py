"""Tests for keyword, fuzzy and hybrid search against an in-memory reference implementation."""

import functools
import math
import re
import unicodedata
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings, strategies

from broadsheet import schemas
from broadsheet.functions.highlights import mark_fragments, mark_whole
from broadsheet.functions.spelling import count_edits
from broadsheet.operators import search as searching
from broadsheet.operators.keyword_index import KeywordIndex, update_index
from broadsheet.plans import search, search_sql
from broadsheet.sources.catalog import load
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    create_df,
    is_valid_embedding,
    records,
    read_table_records,
    l2_normalize,
    values,
    vector,
    write_tables,
)

FIELD_WEIGHTS = {"title": 3, "description": 2, "content": 1}


def tokens(text):
    decomposed = unicodedata.normalize("NFD", (text or "").lower())
    return re.findall(
        r"[^\W_]+",
        "".join(c for c in decomposed if unicodedata.category(c)[0] != "M").replace(
            "đ", "d"
        ),
    )


def compute_edit_distance(left, right):
    table = [
        [i + j if 0 in (i, j) else 0 for j in range(len(right) + 1)]
        for i in range(len(left) + 1)
    ]
    for i, a in enumerate(left, 1):
        for j, b in enumerate(right, 1):
            table[i][j] = min(
                table[i - 1][j] + 1, table[i][j - 1] + 1, table[i - 1][j - 1] + (a != b)
            )
            if i > 1 and j > 1 and a == right[j - 2] and b == left[i - 2]:
                table[i][j] = min(table[i][j], table[i - 2][j - 2] + 1)
    return table[-1][-1]


def get_page_size(request):
    return (
        20 if request["page_size"] is None else max(0, min(request["page_size"], 100))
    )


def sort_by_score(scores, decimals=9):
    return sorted(scores, key=lambda doc_id: (-round(scores[doc_id], decimals), doc_id))


class ReferenceSearch:
    def __init__(self, data_dir):
        self.requests = read_table_records(data_dir, "search_requests")
        self.articles = {
            row["id"]: row for row in read_table_records(data_dir, "indexed_articles")
        }
        self.lengths = defaultdict(dict)
        self.postings = defaultdict(lambda: defaultdict(dict))
        for doc_id, article in self.articles.items():
            for field in FIELD_WEIGHTS:
                term_counts = Counter(tokens(article[field]))
                for term, count in term_counts.items():
                    self.postings[term][field][doc_id] = count
                    self.lengths[field][doc_id] = term_counts.total()
        self.letters = {term: set(term) for term in self.postings}
        self.expand = functools.cache(self._expand)

    def _expand(self, token):
        max_edits = (len(token) > 2) + (len(token) > 5)
        letters = set(token)
        candidates = (
            term for term in self.postings if abs(len(term) - len(token)) <= max_edits
        )
        distances = {
            term: compute_edit_distance(token, term)
            for term in candidates
            if len(letters - self.letters[term]) <= max_edits
        }
        return {
            term: distance
            for term, distance in distances.items()
            if distance <= max_edits
        }

    def fuzzy_scores(self, query_text):
        scores = Counter()
        for field, lengths in self.lengths.items():
            avg_length, field_scores = sum(lengths.values()) / len(lengths), Counter()
            for token in set(tokens(query_text)):
                best_scores = Counter()
                for term, distance in self.expand(token).items():
                    postings = self.postings[term].get(field, {})
                    idf = math.log(
                        1 + (len(lengths) - len(postings) + 0.5) / (len(postings) + 0.5)
                    )
                    for doc_id, tf in postings.items():
                        bm25 = (
                            idf
                            * 2.2
                            * tf
                            / (tf + 1.2 * (0.25 + 0.75 * lengths[doc_id] / avg_length))
                        )
                        best_scores[doc_id] = max(
                            best_scores[doc_id],
                            bm25 * (1 - distance / min(len(token), len(term))),
                        )
                field_scores.update(best_scores)
            scores |= {
                doc_id: FIELD_WEIGHTS[field] * total
                for doc_id, total in field_scores.items()
            }
        return scores


@pytest.fixture(scope="module")
def odd_dir(tmp_path_factory):
    articles = [
        {
            "id": "a",
            "title": "Đường phố ngập",
            "content": "ab abc internationalisation",
            "source": "s",
        },
        {
            "id": "b",
            "title": "duogn",
            "description": "phố phố",
            "content": "ca straße",
            "embedding": vector(1, 1),
        },
        {
            "id": "c",
            "title": "!!!",
            "content": "xinternationalisaiton",
            "category": "c",
            "embedding": vector(1),
        },
        {"id": "d"},
    ]
    query_texts = [
        None,
        "",
        "DUONG duong pho",
        "bac ba ca",
        "internationalisation",
        "strase",
    ]
    requests = [
        {"query_text": text, "embedding": vector(n % 2)}
        for n, text in enumerate(query_texts)
    ]
    requests += [
        {"query_text": "pho", "source": source, "category": ""}
        for source in ("s", "", "nowhere")
    ]
    pagination_cases = [
        (1, 1),
        (-1, 5),
        (0, 0),
        (-1, -1),
        (2**31 - 1, 2**31 - 1),
        (None, 500),
    ]
    requests += [
        {"query_text": "pho", "page_number": p, "page_size": s, "embedding": vector(1)}
        for p, s in pagination_cases
    ]
    requests = [{"request_id": n, **request} for n, request in enumerate(requests)]
    return write_tables(
        tmp_path_factory.mktemp("odd"),
        indexed_articles=articles,
        search_requests=requests,
    )


@pytest.fixture(scope="module", params=["data_dir", "odd_dir"])
def corpus(request):
    input_dir = request.getfixturevalue(request.param)
    return input_dir, ReferenceSearch(input_dir)


@settings(deadline=None, database=None, max_examples=1000)
@given(strategies.text("abc", max_size=6), strategies.text("abc", max_size=6))
def test_count_edits(left, right):
    assert count_edits(left, right) == min(compute_edit_distance(left, right), 3)


def test_term_expansion(spark, corpus):
    input_dir, reference = corpus
    expected = [
        (token, term, distance, len(set().union(*reference.postings[term].values())))
        for token in {
            token
            for request in reference.requests
            for token in tokens(request["query_text"])
        }
        for term, distance in reference.expand(token).items()
    ]
    actual_df = search.fuzzy_term_expansion(spark, input_dir)
    assert_same_rows(values(actual_df, *actual_df.columns), expected)


def test_fuzzy_search(spark, corpus):
    input_dir, reference = corpus
    expected = []
    for request in reference.requests:
        scores = reference.fuzzy_scores(request["query_text"])
        filters = {
            field: request[field] for field in ("source", "category") if request[field]
        }.items()
        hits = [
            doc_id
            for doc_id in sort_by_score(scores)
            if all(reference.articles[doc_id][k] == v for k, v in filters)
        ]
        expected += [
            (request["request_id"], position + 1, doc_id, scores[doc_id])
            for position, doc_id in enumerate(hits)
            if get_page_size(request)
            and position // get_page_size(request) == (request["page_number"] or 0)
        ]
    assert_same_rows(
        values(
            search.keyword_search_fuzzy(spark, input_dir),
            "request_id",
            "rank",
            "id",
            "score",
        ),
        expected,
    )


def test_hybrid_search(spark, corpus):
    input_dir, reference = corpus
    unit_vectors = {
        doc_id: l2_normalize(row["embedding"])
        for doc_id, row in reference.articles.items()
        if is_valid_embedding(row["embedding"])
    }
    expected = []
    for request in reference.requests:
        query_vector = (
            l2_normalize(request["embedding"])
            if is_valid_embedding(request["embedding"])
            else None
        )
        cosine_scores = {
            doc_id: vector @ query_vector
            for doc_id, vector in unit_vectors.items()
            if query_vector is not None
        }
        rankings = [
            {
                doc_id: rank
                for rank, doc_id in enumerate(
                    sort_by_score(scores)[: 2 * get_page_size(request)], 1
                )
            }
            for scores in (reference.fuzzy_scores(request["query_text"]), cosine_scores)
        ]
        rrf_scores = {
            doc_id: sum(
                1 / (60 + ranks[doc_id]) for ranks in rankings if doc_id in ranks
            )
            for doc_id in rankings[0] | rankings[1]
        }
        expected += [
            (
                request["request_id"],
                rank,
                doc_id,
                rrf_scores[doc_id],
                rankings[0].get(doc_id),
                rankings[1].get(doc_id),
            )
            for rank, doc_id in enumerate(
                sort_by_score(rrf_scores, 12)[: get_page_size(request)], 1
            )
        ]
    actual_df = search.hybrid_search(spark, input_dir)
    assert_same_rows(values(actual_df, *actual_df.columns), expected)


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (search.search_result_totals, search_sql.RESULT_TOTALS),
        (search.semantic_search, search_sql.VECTOR_PAGES),
    ],
    ids=["totals", "vectors"],
)
def test_edge_case_requests_match_sql(spark, odd_dir, query, sql):
    assert assert_matches_sql(query(spark, odd_dir), sql, odd_dir) > 0


def check_fragments(content, query_terms, fragments):
    assert len(fragments) <= 3 and bool(fragments) == bool(
        query_terms & set(tokens(content))
    )
    highlighted = mark_whole(content, query_terms)
    position = 0
    for fragment in fragments:
        assert "<em>" in fragment and len(re.sub("</?em>", "", fragment)) <= 150
        position = (
            re.compile(rf"(?<![^\W_]){re.escape(fragment)}(?![^\W_])")
            .search(highlighted, position)
            .end()
        )


def test_highlighting_preserves_original_text():
    title = "Phố, " + unicodedata.normalize("NFD", "PHỐ") + " phone"
    assert (
        mark_whole(title, ["pho"])
        == f"<em>Phố</em>, <em>{unicodedata.normalize('NFD', 'PHỐ')}</em> phone"
    )
    assert mark_whole(title, ["ph"]) is None and mark_whole(None, ["pho"]) is None


@settings(deadline=None, database=None)
@given(
    strategies.lists(
        strategies.sampled_from(
            ["Mưa ", "mua, ", "other ", "📰 ", "x" * 148 + " ", " " * 60]
        )
    )
)
def test_fragments_respect_length_limit_word_boundaries_and_order(parts):
    check_fragments("".join(parts), {"mua"}, mark_fragments("".join(parts), ["mua"]))


def test_every_hit_is_highlighted(spark, data_dir):
    articles = {
        row["id"]: row for row in read_table_records(data_dir, "indexed_articles")
    }
    terms_by_request = {
        row["request_id"]: set(tokens(row["query_text"]))
        for row in read_table_records(data_dir, "search_requests")
    }
    highlights_df = search.search_highlights(spark, data_dir)
    hits_sql = f"SELECT request_id, id FROM ({search_sql.KEYWORD_PAGES})"
    assert (
        assert_matches_sql(highlights_df.select("request_id", "id"), hits_sql, data_dir)
        > 0
    )
    for row in records(highlights_df):
        article, query_terms, title = (
            articles[row["id"]],
            terms_by_request[row["request_id"]],
            row["highlight_title"],
        )
        highlighted_tokens = tokens(" ".join(re.findall("<em>(.*?)</em>", title or "")))
        assert highlighted_tokens == [
            token for token in tokens(article["title"]) if token in query_terms
        ]
        assert title is None or (
            highlighted_tokens and re.sub("</?em>", "", title) == article["title"]
        )
        check_fragments(article["content"], query_terms, row["content_fragments"])


def test_incremental_index_update_matches_full_rebuild(
    spark, odd_dir, tmp_path, capsys
):
    path = str(tmp_path)
    current_articles = {
        row["id"]: row for row in read_table_records(odd_dir, "indexed_articles")
    }
    KeywordIndex.of(load(spark, odd_dir, "indexed_articles")).save(path)
    first_batch = [
        {"id": "b", "title": "phố mới"},
        {"id": "e", "content": "ab ab"},
        {"id": "a", "title": "once"},
    ]
    for changes in (first_batch, [{"id": "a", "title": "twice phố"}, {"id": "c"}]):
        update_index(path, create_df(spark, schemas.INDEXED_ARTICLE, changes))
        current_articles |= {row["id"]: row for row in changes}
    updated_index = KeywordIndex.load(spark, path)
    rebuilt_index = KeywordIndex.of(
        create_df(spark, schemas.INDEXED_ARTICLE, current_articles.values())
    )
    for attr in ("postings", "terms", "fields"):
        columns = getattr(rebuilt_index, attr).columns
        assert values(getattr(updated_index, attr), *columns) == values(
            getattr(rebuilt_index, attr), *columns
        )

    requests_df = searching.with_paging(
        create_df(
            spark, schemas.SEARCH_REQUEST, [{"request_id": 1, "query_text": "pho"}]
        )
    )
    ranked_df = searching.rank_by_keywords(requests_df, updated_index)
    assert values(ranked_df, "rank", "id") == [(1, "a"), (2, "b")]
    ranked_df.explain("formatted")
    assert re.search(r"PushedFilters: \[.*EqualTo\(term,pho\)", capsys.readouterr().out)


def test_semantic_search_from_text_ranks_matching_article_first(spark, odd_dir):
    top_hits_df = search.semantic_search_from_text(
        spark, odd_dir, "hashed-words-768"
    ).filter("rank = 1 AND request_id < 3")
    assert values(top_hits_df, "request_id", "id") == [(2, "a")]


def test_pagination_ranks_deep_pages_and_skips_out_of_range_pages(spark, tmp_path):
    articles = [
        {
            "id": f"a{n}",
            "title": "rain" + " x" * (n % 7),
            "embedding": vector(1, n / 999),
        }
        for n in range(1150)
    ]
    requests = [
        {
            "request_id": n,
            "query_text": "rain",
            "embedding": vector(1),
            "page_size": 100,
            "page_number": page,
        }
        for n, page in enumerate([0, 11, 12, 2**31 - 1])
    ]
    input_dir = write_tables(
        tmp_path, indexed_articles=articles, search_requests=requests
    )
    assert values(
        searching.with_paging(load(spark, input_dir, "search_requests"), 1150),
        "request_id",
    ) == [0, 1]
    assert (
        assert_matches_sql(
            search.keyword_search(spark, input_dir), search_sql.KEYWORD_PAGES, input_dir
        )
        == 150
    )
    assert (
        assert_matches_sql(
            search.semantic_search(spark, input_dir), search_sql.VECTOR_PAGES, input_dir
        )
        == 150
    )
