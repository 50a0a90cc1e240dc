"""DuckDB SQL fragments shared by the other ``*_sql`` modules.

The reference SQL favours simplicity over performance, for example by comparing all pairs. It defines the expected
results for tests and is not intended as an alternative execution backend.
"""

from __future__ import annotations

from collections.abc import Sequence

from broadsheet.schemas import PAYLOAD_FIELD_NAMES, REQUIRED_FIELDS, Schema

NOW_MS = 1740787200000

_JSON_TYPES = {
    "string": ("VARCHAR", "'VARCHAR'"),
    "int": ("INTEGER", "'BIGINT', 'UBIGINT'"),
    "bigint": ("BIGINT", "'BIGINT', 'UBIGINT'"),
    "array<string>": ("VARCHAR[]", "'VARCHAR'"),
    "array<double>": ("DOUBLE[]", "'BIGINT', 'UBIGINT', 'DOUBLE'"),
}


def words(text: str) -> str:
    """Build an expression that lowercases text and splits it on ASCII whitespace."""
    return rf"regexp_extract_all(lower({text}), '[^ \t\n\x0B\f\r]+')"


def tokens(text: str) -> str:
    """Build an expression that extracts lowercase, accent-folded search tokens."""
    return rf"regexp_extract_all(replace(strip_accents(lower({text})), 'đ', 'd'), '[\p{{L}}\p{{N}}]+')"


def is_usable_vector(vector: str) -> str:
    """Whether a vector has 768 finite numbers, not all zero."""
    is_finite = f"len({vector}) = 768 AND len(list_filter({vector}, lambda x: isfinite(x))) = 768"
    return f"coalesce({is_finite} AND len(list_filter({vector}, lambda x: x != 0)) > 0, false)"


def mean_vectors_query(relation: str, key: str) -> str:
    """Build a query for the element-wise ``mean`` of the valid embeddings per key."""
    return f"""
        SELECT {key}, list(value ORDER BY place) AS mean
        FROM (SELECT {key}, place, avg(embedding[place]) AS value
              FROM (SELECT * FROM {relation} WHERE {key} IS NOT NULL AND {is_usable_vector("embedding")}), range(1, 769) AS r(place)
              GROUP BY ALL)
        GROUP BY {key}"""


def similar_sets_query(word_sets: str, threshold_tenths: int) -> str:
    """Build a query for ordered pairs ``a``, ``b`` of distinct nodes with Jaccard >= ``threshold_tenths / 10``."""
    return f"""
        WITH held AS (SELECT DISTINCT node, unnest(words) AS word FROM {word_sets}),
             sized AS (SELECT *, count(*) OVER (PARTITION BY node) AS size FROM held)
        SELECT x.node AS a, y.node AS b, count(*) / (x.size + y.size - count(*)) AS similarity
        FROM sized AS x JOIN sized AS y ON x.word = y.word AND x.node != y.node
        GROUP BY x.node, y.node, x.size, y.size
        HAVING 10 * count(*) >= {threshold_tenths} * (x.size + y.size - count(*))"""


def transitive_closure_query(nodes: str, edges: str) -> str:
    """Build a query that pairs each ``node`` with every reachable ``peer``, including itself."""
    return f"""
        WITH RECURSIVE reach(node, peer) AS (
            SELECT node, node FROM {nodes} UNION SELECT node, b FROM reach JOIN {edges} ON peer = a)
        SELECT * FROM reach"""


def message_validation_query(
    log_table: str, schema: Schema, required_fields: Sequence[str] = REQUIRED_FIELDS
) -> str:
    """Build a query for each message's ID, validation ``status`` and parsed payload fields."""
    select_exprs, type_error_conditions = [], []
    for name, data_type in schema.items():
        path, (sql_type, json_types) = (
            f"$.{PAYLOAD_FIELD_NAMES.get(name, name)}",
            _JSON_TYPES[data_type],
        )
        if data_type.startswith("array"):
            select_exprs.append(f"TRY_CAST(body -> '{path}' AS {sql_type}) AS {name}")
            type_error_conditions.append(
                f"json_type(body, '{path}') NOT IN ('NULL', 'ARRAY')"
            )
            type_error_conditions.append(
                f"NOT list_has_all([{json_types}], json_type(body, '{path}[*]'))"
            )
        else:
            select_exprs.append(f"TRY_CAST(body ->> '{path}' AS {sql_type}) AS {name}")
            type_error_conditions.append(
                f"json_type(body, '{path}') NOT IN ('NULL', {json_types})"
            )
            type_error_conditions.append(
                f"(json_type(body, '{path}') != 'NULL' AND {name} IS NULL)"
            )
    return f"""
        SELECT * EXCLUDE (body),
               CASE WHEN json_type(body) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
                    WHEN {" OR ".join(type_error_conditions)} THEN 'mistyped'
                    WHEN {" OR ".join(f"{name} IS NULL" for name in required_fields)} THEN 'incomplete'
                    ELSE 'valid' END AS status
        FROM (SELECT message_id, body, {", ".join(select_exprs)}
              FROM (SELECT message_id, TRY_CAST(payload AS JSON) AS body FROM {log_table}))"""
