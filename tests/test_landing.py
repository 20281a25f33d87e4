"""Check type casting of landed JSON against a row-by-row Python reference implementation."""

import json
import re
from collections import defaultdict
from datetime import UTC, datetime
from decimal import ROUND_HALF_UP, Context, Decimal
from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from farehouse.landing.records import (
    DECLARED_SCHEMAS,
    landing_schema_drift,
    landing_trips_typed,
)
from farehouse.streaming.feed import FeedConfig
from farehouse.streaming.landing import stream_landing_payments
from tests.support.compare import rows, run_sql
from tests.support.failures import crash_after_commit
from tests.support.tables import at, landing_record, write_source

# All payloads below are synthetic, and many are intentionally malformed.
WHOLE_PAYLOADS = [
    *[None, "", " ", "null", "7", '"text"', "[]", "[{}]"],
    *["{", "{}", " {\n} ", "{}{}", "{},{}", "{} x"],
    *[
        "{}]",
        '{},{"_end":"0"}]',
        '{"_end":1}',
        "{'trip_id':1}",
        "{trip_id:1}",
        "{1:2}",
        '{"a":1,}',
    ],
    *[
        '{"trip_id":1,"trip_id":2}',
        '{"trip_id":1,"trip_id":null}',
        '{"trip_id":null,"trip_id":3}',
    ],
    *[
        '{"Trip_id":"x"}',
        '{"trip\\u005fid":4}',
        '{"note":{"trip_id":"x"}}',
        '{"":null}',
        "{}//",
    ],
    *['{"note":"a\\": 1, \\\\","trip_id" :\t5}', '{"status":"line\nbreak"}'],
    '{"note":[1,{"a":2}]}',
    json.dumps({"note": 'long "text": 1 \\ ' * 20_000, "trip_id": 6}),
    json.dumps({**{f"field {number}": None for number in range(3000)}, "trip_id": 7}),
    json.dumps({"checksum": 10**1500, "checksums": [10**1500], "trip_id": 8}),
    '{"trip_id":9,"note":' + "[" * 1200 + "]" * 1200 + "}",
    '{"trip_id":10,"note":' + '{"a":' * 1200 + "null" + "}" * 1201,
    json.dumps({"n" * 60_000: None, "note": {"\u00e9" * 60_000: 1}, "trip_id": 11}),
    *[
        '{"%s\\q":1}' % ("n" * 60_000),
        '{,"a":1}',
        '{"a":[1,"b":2]}',
        '{"a":[1}}',
        '{"a":{"b":1]}',
    ],
    *['[{"a":1}]', '{"name":"x","null":"y"}', '{"a":"{\\"b\\":null}","c" : null }'],
]
FIELD_VALUES = [
    *["0", "-0", "12", '"12"', '"007"', "007"],
    *["2.5", '"-2.5"', "2.4999999999999999999", "1.", '".5"'],
    *['"1."', "1e3", '"1e3"', '"+1"', '" 1"', '"1\\n"', '"١"'],
    *['""', "NaN", '"NaN"', "Infinity", "-"],
    *[
        "9223372036854775807",
        "9223372036854775807.5",
        "-9223372036854775808.4",
        "9" * 50,
    ],
    *["12345678901234567.5", "0.0000000005", "9999999999999999999.9999999995"],
    *["1.50", f'"{"0" * 60}1"', f"0.{'4' * 60}"],
    *[
        "true",
        "false",
        '"TRUE"',
        '"fAlse"',
        "True",
        '"yes"',
        '"true "',
        "null",
        '"null"',
    ],
    *[
        "{}",
        "[]",
        '{"a": 1}',
        '"{\\"a\\":1}"',
        '"[1]"',
        '"=1"',
        '"é\\u00e9 😀"',
        '"$1\\\\"',
    ],
    *[
        '"2026-03-08 02:30:00"',
        '"2026-03-08T02:30:00.123456Z"',
        '"2026-01-01T00:10:00+05:30"',
    ],
    *[
        '"2026-12-31 23:50:00.5-00:30"',
        '"2026-01-01 00:00:00.1234567"',
        '"2026-02-29 00:00:00"',
    ],
    *['"2024-02-29 00:00:00"', '"2026-01-01 24:00:00"', '"2026-01-01 00:00:60"'],
    '"2026-1-1 0:0:0"',
    *[
        '"2026-01-01"',
        '"0000-00-00 00:00:00"',
        '"0000-01-01 00:00:00"',
        '"2026-01-01 00:00:00z"',
    ],
    *[
        '"2026-01-01 00:00:00+0100"',
        '"2026-01-01 00:00:00+24:00"',
        '"2026-01-01 00:00:00."',
    ],
    *[
        '"1500-02-28 00:00:00"',
        '"0001-01-01 00:00:00+01:00"',
        '"9999-12-31 23:59:59-01:00"',
    ],
]
FIELDS = [
    "trip_id",
    "actual_fare",
    "amount",
    "status",
    "currency",
    "is_corporate",
    "created_at",
]
TIMESTAMP_PATTERN = (
    r"\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:[0-5]\d)?"
)


def make_edge_case_records():
    payloads = WHOLE_PAYLOADS + [
        f'{{"{field}": {value}}}' for field in FIELDS for value in FIELD_VALUES
    ]
    rng = Random(11)
    valid_payload = '{"trip_id":1.5,"note":{"a":[true,"b:"]},"status":"ok","created_at":"2026-01-02 03:04:05"}'
    for _ in range(1500):
        offset = rng.randrange(len(valid_payload))
        typo = rng.choice(["", *'{}[]":,\\ 0-.et'])
        payloads.append(
            valid_payload[:offset] + typo + valid_payload[offset + rng.randrange(3) :]
        )
    records = [
        landing_record(payload, source_table, synced_at=at(hours=rng.randrange(100)))
        for payload in payloads
        for source_table in ("trips", "payments")
    ]
    records += [landing_record('{"trip_id":1}', "Trips"), *rng.sample(records, 300)]
    rng.shuffle(records)
    return records


def parse_reference_payload(payload):
    """Parse a payload, keeping numbers as strings. Return None unless it is one JSON object."""
    try:
        fields = json.loads(payload, parse_int=str, parse_float=str, parse_constant=int)
    except (TypeError, ValueError):
        return None
    return fields if isinstance(fields, dict) else None


def convert_value(value, dtype):
    if value is None:
        return None
    if isinstance(value, dict | list):
        raise ValueError(value)
    value = json.dumps(value) if isinstance(value, bool) else value
    if dtype == "STRING":
        return value
    if dtype == "BOOLEAN":
        return bool(["false", "true"].index(value.lower()))
    if not re.fullmatch(
        TIMESTAMP_PATTERN if dtype == "TIMESTAMP_NTZ" else r"-?\d+(\.\d+)?",
        value,
        re.ASCII,
    ):
        raise ValueError(value)
    if dtype == "TIMESTAMP_NTZ":
        timestamp = datetime.fromisoformat(value)
        return (
            timestamp.astimezone(UTC).replace(tzinfo=None)
            if timestamp.tzinfo
            else timestamp
        )
    step = Decimal(1 if dtype == "BIGINT" else "1e-9")
    number = Decimal(value).quantize(step, ROUND_HALF_UP, Context(prec=200))
    if not (
        -(2**63) <= number < 2**63 if dtype == "BIGINT" else -(10**19) < number < 10**19
    ):
        raise OverflowError(value)
    return number


def read_distinct_records(folder):
    return run_sql(
        folder, "SELECT DISTINCT * FROM landing_records ORDER BY load_seq"
    ).to_pylist()


def cast_records_in_python(folder, source_table):
    columns = DECLARED_SCHEMAS[source_table].columns
    for record in read_distinct_records(folder):
        if record["source_table"] == source_table:
            fields, outcome, values = (
                parse_reference_payload(record["payload"]),
                "malformed",
                [None] * len(columns),
            )
            if fields is not None:
                try:
                    values = [
                        convert_value(fields.get(name), dtype)
                        for name, dtype in columns.items()
                    ]
                    outcome = "ok"
                except (ValueError, OverflowError):
                    outcome = "bad_value"
            yield record["load_seq"], outcome, *values


@pytest.fixture(scope="module", params=["awkward", "small"])
def folder(request, tmp_path_factory):
    if request.param == "small":
        return request.getfixturevalue("small")
    return write_source(
        tmp_path_factory.mktemp("awkward"),
        {"landing_records": make_edge_case_records()},
    )


def test_trips_are_cast_or_quarantined(spark, folder, warehouse):
    expected = list(cast_records_in_python(folder, "trips"))
    assert rows(landing_trips_typed(spark, folder, warehouse)) == expected
    payloads = {
        record["load_seq"]: record["payload"]
        for record in read_distinct_records(folder)
    }
    rejects_df = warehouse.table("quarantine", "landed_trips_rejects").read()
    assert rows(rejects_df, "load_seq", "reason", "payload") == [
        (load_seq, outcome, payloads[load_seq])
        for load_seq, outcome, *_ in expected
        if outcome != "ok"
    ]


def test_streamed_payments_match_python_reference(spark, folder):
    expected = list(cast_records_in_python(folder, "payments"))
    assert rows(stream_landing_payments(spark, folder)) == expected


def test_payment_stream_writes_exactly_once_across_batches_and_crashes(
    spark, source, warehouse
):
    records = make_edge_case_records()
    stream_landing_payments(spark, source(landing_records=records[::3]), warehouse)
    with crash_after_commit(), pytest.raises(
        StreamingQueryException, match="made-up crash"
    ):
        stream_landing_payments(spark, source(landing_records=records[1::3]), warehouse)
    folder = source(landing_records=records)
    result_df = stream_landing_payments(
        spark, folder, warehouse, FeedConfig(files_per_batch=1)
    )
    assert rows(result_df) == list(cast_records_in_python(folder, "payments"))


def test_schema_drift_counts_each_field_once_per_record(spark, folder):
    occurrences_by_field = defaultdict(list)
    for record in read_distinct_records(folder):
        for name, value in (parse_reference_payload(record["payload"]) or {}).items():
            occurrences_by_field[record["source_table"], name].append(
                (record["synced_at"], value is None)
            )
    expected = []
    for (source_table, name), occurrences in sorted(occurrences_by_field.items()):
        is_declared = (
            source_table in DECLARED_SCHEMAS
            and name in DECLARED_SCHEMAS[source_table].columns
        )
        sync_times, null_flags = zip(*occurrences)
        metrics = len(occurrences), sum(null_flags), min(sync_times), max(sync_times)
        expected.append((source_table, name, is_declared, *metrics))
    assert rows(landing_schema_drift(spark, folder)) == expected
