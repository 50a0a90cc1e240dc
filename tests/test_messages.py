"""Tests for strict JSON decoding, lossless round trips and message logs. The invalid payloads are synthetic."""

import datetime
import json

from broadsheet import schemas
from broadsheet.operators.messages import decode_messages, get_payload_field_name
from broadsheet.plans.storage import publish_article_messages
from broadsheet.sources.logs import KafkaLog, from_kafka, open_log, to_kafka
from tests.support import create_df, records, read_table_records, values

VALID_PAYLOAD = {
    "id": "a",
    "url": "",
    "title": "t",
    "content": "c\n\u0000📰",
    "source": "s",
    "crawlTime": 2**62,
}


def make_payload(**overrides):
    return json.dumps({**VALID_PAYLOAD, **overrides})


def test_decode_messages_assigns_validation_status(spark):
    valid = make_payload()
    cases = {
        "valid": [
            valid,
            f" \n{valid}\t",
            make_payload(
                author=None,
                tags=[],
                embedding=[1, 2.5e-3],
                word_count=3,
                cluster_id=2**40,
            ),
            make_payload(meta={"id": 5, "tags": "x"}, Title=7, _end=[1], error="x"),
            valid[:-1] + ', "extra": {"k": 1, "k": 2}}',
        ],
        "malformed": [
            *(None, "", "null", "42", '"text"', "[]", f"[{valid}]"),
            *(
                valid[:-1],
                valid + " x",
                valid + valid,
                f"{valid},{valid}",
                valid + "]}",
                valid + ',{"_end":"0"}]}',
            ),
            *(
                valid.replace('"', "'"),
                valid[:-1] + ",}",
                make_payload(embedding=[float("nan")]),
            ),
        ],
        "mistyped": [
            *(
                make_payload(id=5),
                make_payload(title=["t"]),
                make_payload(author={"a": 1}),
                make_payload(url=True),
            ),
            *(make_payload(crawlTime=value) for value in ("1", "", 1.0, 2**63, True)),
            *(
                make_payload(tags=value)
                for value in ("a", [1], ["a", None], [["a"]], {})
            ),
            *(
                make_payload(embedding=value)
                for value in ("[1]", ["1"], [None], ["NaN"])
            ),
            make_payload(id=None, word_count="3"),
        ],
        "incomplete": [
            "{}",
            make_payload(title=None),
            valid.replace("crawlTime", "crawltime"),
        ],
    }
    expected = [
        (status, payload) for status, payloads in cases.items() for payload in payloads
    ]
    messages_df = create_df(
        spark,
        schemas.MESSAGE,
        ({"message_id": n, "payload": p} for n, (_, p) in enumerate(expected)),
    )
    decoded = sorted(
        records(decode_messages(messages_df, schemas.EMBEDDED_PAYLOAD)),
        key=lambda row: row["message_id"],
    )
    assert [(row["status"], row["payload"]) for row in decoded] == expected
    assert all(
        (row["article"] is not None) == (row["status"] == "valid") for row in decoded
    )
    assert {
        get_payload_field_name(name): value
        for name, value in decoded[0]["article"].items()
        if value is not None
    } == VALID_PAYLOAD


def test_published_messages_round_trip_to_source_rows(spark, data_dir):
    articles = {
        row["id"]: row for row in read_table_records(data_dir, "cleaned_articles")
    }
    messages = records(publish_article_messages(spark, data_dir))
    assert sorted(message["message_key"] for message in messages) == sorted(articles)
    for message in messages:
        payload = json.loads(message["payload"])
        assert message["field_names"] == sorted(payload)
        payload["process_time"] = datetime.datetime.fromisoformat(
            payload["process_time"]
        )
        row = articles[message["message_key"]]
        assert payload == {
            get_payload_field_name(name): value
            for name, value in row.items()
            if value is not None
        }


def test_open_log_parses_kafka_uri(spark):
    assert open_log(
        spark, "kafka://a:9092,b:9092/raw?startingOffsets=latest"
    ) == KafkaLog(
        spark,
        "raw",
        {"kafka.bootstrap.servers": "a:9092,b:9092", "startingOffsets": "latest"},
    )


def test_kafka_conversion_preserves_per_key_order_and_routes_dead_letters(spark):
    kafka_df = spark.range(3).selectExpr(
        "binary('k') AS key",
        "binary(string(id)) AS value",
        "7 AS partition",
        "id AS offset",
        "now() AS timestamp",
    )
    messages_df = from_kafka(kafka_df)
    assert messages_df.dtypes == list(schemas.MESSAGE.items())
    assert [payload for _, payload in values(messages_df, "message_id", "payload")] == [
        "0",
        "1",
        "2",
    ]
    routed_df = to_kafka(
        messages_df.selectExpr("*", "IF(payload = '1', 'bad', NULL) AS error"), "out"
    )
    assert values(routed_df, "value", "topic") == [
        ("0", "out"),
        ("1", "out.failed"),
        ("2", "out"),
    ]
