"""Verify that log line and classifier reply parsing matches a strict JSON parser.

All inputs are synthetic, and any corruption is intentional.
"""

import json
import random
import re
from collections import Counter
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tests.brute_force import parse_json_object
from tests.odd_tables import EDGE_CASE_STRINGS, MALFORMED_LINES
from tests.support import assert_rows_equal
from watchgrain.functions import strict_json
from watchgrain.operators.search.replies import decode_replies
from watchgrain.operators.viewing.raw_lines import parse_lines, schema_drift
from watchgrain.sources import schemas

VALID_LINES = [
    '{"_id":"1","_source":{"Contract":"C1","TotalDuration":12,"AppName":"VOD"}}',
    '{"_source":{"AppName":"a\\"}\\\\","TotalDuration":null,"Contract":"C2"},"x":[1,{"y":2.5}]}',
    '{"_source":{"Contract":"C3","Contract":"C4","TotalDuration":-7}}',
]
EDGE_CASE_LINES = [
    '{"_source":{}}}',
    '{"_source":{}}]',
    '{"_source":{}},{}',
    '{"_source":{}}]["',
    '[{"_source":{}}]',
    "{'_source':{}}",
    '{"_source":""}',
    '{"_source":[{}]}',
    '{"_source":"{}"}',
    '{"_SOURCE":{}}',
    '{"_source":5,"_source":{"Contract":"C1","TotalDuration":3}}',
    '{"_source":{"Contract":"C1","TotalDuration":3},"_source":5}',
    '{"_source":[{}],"_source":{"AppName":"VOD"},"_source":{"Contract":"C1"}}',
    '{"_source":{"TotalDuration":{"a":1,"a":2},"TotalDuration":4}}',
    '{"_source":{},"_misfit":"x"}',
    '{"_source":{"contract":"C1"}}',
    '{"_source":{"Contract":"tab\there"}}',
    '{"_source":{},"x":"\\q"}',
    '{"_source":{},"x":NaN}',
    '{"_source":{}} // note',
    '\t {"_source": {"Contract": ""}} ',
    "\xa0",
    '{"_source":{"a\\":12":34,"b":"c\\":56",":78":"\\u00e9x","d": 90.50,"e":"x\\"}}',
    '{"_source":{"a\\":12":34,"b":"c\\":56",":78":"\\u00e9x","d": 90.50,"e":10e1}}',
    *(
        '{"_source":{"TotalDuration":%s}}' % value
        for value in (
            "1e3",
            "-0",
            "01",
            "true",
            '""',
            "[]",
            '{"a":1,"a":2}',
            2**63 - 1,
            2**63,
            -(2**63),
        )
    ),
]
JSON_TYPES = {
    str: "string",
    int: "integer",
    float: "fraction",
    bool: "boolean",
    dict: "object",
    list: "array",
    type(None): "null",
}


@pytest.fixture(scope="module")
def lines() -> list[str]:
    rng = random.Random(1)
    corrupted_lines = []
    for _ in range(4000):
        text = rng.choice(VALID_LINES)
        for _ in range(rng.randint(1, 2)):
            pos = rng.randrange(len(text) + 1)
            replacement = rng.choice([*'{}[]",:\\ 0e.-x', ""])
            text = text[:pos] + replacement + text[pos + rng.randint(0, 2) :]
        corrupted_lines.append(text)
    return sorted({*VALID_LINES, *EDGE_CASE_LINES, *MALFORMED_LINES, *corrupted_lines})


def reference_parse_line(line: str) -> tuple:
    document = parse_json_object(line)
    if not line.strip(" \t"):
        return "blank", None, None, None
    if document is None:
        return "malformed", None, None, None
    if not isinstance(source := document.get("_source"), dict):
        return "no_source", None, None, None
    duration = source.get("TotalDuration")
    if duration is not None and (
        type(duration) is not int or not -(2**63) <= duration < 2**63
    ):
        return "bad_duration", None, None, None
    literals = extract_member_literals(extract_member_literals(line)["_source"])
    text_fields = (
        (source.get(name), literals.get(name)) for name in ("Contract", "AppName")
    )
    return (
        "ok",
        *(
            value if isinstance(value, str | None) else raw
            for value, raw in text_fields
        ),
        duration,
    )


def extract_member_literals(json_object: str) -> dict[str, str]:
    """Return the raw JSON text of each member's value, with whitespace outside strings removed."""
    text = re.sub(r'("(?:[^"\\]|\\.)*")|\s+', r"\1", json_object)
    decode = json.JSONDecoder().raw_decode
    members = {}
    pos = 0
    while pos < len(text) - 2:
        name, colon_pos = decode(text, pos + 1)
        _, pos = decode(text, colon_pos + 1)
        members[name] = text[colon_pos + 1 : pos]
    return members


def make_lines_df(spark, lines, file_name="20220401.json"):
    return spark.createDataFrame(
        [(file_name, line) for line in lines], "file_name string, line_text string"
    )


def test_parse_lines_matches_strict_parser(spark, lines):
    parsed_df = parse_lines(make_lines_df(spark, lines)).drop("file_name", "log_date")
    assert_rows_equal(
        parsed_df, [(line, *reference_parse_line(line)) for line in lines]
    )


def test_non_string_values_preserve_raw_json_text(spark):
    literals = [
        "1.50",
        "1e3",
        "1E+3",
        "-0",
        "-0.0",
        "0",
        "1e999",
        "-1e999",
        "true",
        "7" * 40,
    ]
    literals += ["12345678901234567890.12", "12345678901234567890.13"]
    expected = dict(zip(literals, literals)) | {
        '[ 1.50 , "a  b" , null ]': '[1.50,"a  b",null]',
        r'{"z": "é\/\"\\", "a": "é😀$1", "z": {}}': r'{"z":"é\/\"\\","a":"é😀$1","z":{}}',
        '"1.50"': "1.50",
        r'"[ é ]"': "[ é ]",
    }
    template = r'{"x":{"Contract":2.0},"_source":{"Contract" : %s,"AppName":%s}}'
    expected_by_line = {
        template % (value, value): text for value, text in expected.items()
    }
    parsed_df = parse_lines(make_lines_df(spark, expected_by_line)).select(
        "line_text", "contract", "app_name"
    )
    assert_rows_equal(
        parsed_df, [(line, text, text) for line, text in expected_by_line.items()]
    )


def test_typed_members_match_strict_parser(spark, lines):
    line_col = F.col("line_text")
    raw_members_col = F.when(
        strict_json.is_json_object(line_col),
        strict_json.raw_members(line_col, inside="_source"),
    )
    members_df = make_lines_df(spark, lines).select(
        line_col, F.inline(strict_json.typed_members(raw_members_col))
    )
    expected = [
        (line, name, JSON_TYPES[type(value)], value if isinstance(value, str) else None)
        for line in lines
        if isinstance(source := (parse_json_object(line) or {}).get("_source"), dict)
        for name, value in source.items()
    ]
    assert_rows_equal(members_df, expected)


def test_schema_drift_grouping_preserves_names_types_and_validity(spark, lines):
    sources = [(parse_json_object(line) or {}).get("_source") for line in lines]
    sources = [source for source in sources if isinstance(source, dict)]
    member_counts = Counter(
        (name, JSON_TYPES[type(s[name])]) for s in sources for name in s
    )
    expected = [
        (*member, count, count / len(sources), 1)
        for member, count in member_counts.items()
    ]
    assert_rows_equal(
        schema_drift(make_lines_df(spark, lines)).drop("file_name"), expected
    )


def test_accepts_only_files_named_with_valid_date(spark):
    invalid_names = [
        "20220431.json",
        "20220401.json.tmp",
        "x20220401.json",
        "20220401.JSON",
        "20220401.json\n",
    ]
    rows = [(name, VALID_LINES[0]) for name in [*invalid_names, "20240229.json"]]
    parsed_df = parse_lines(
        spark.createDataFrame(rows, "file_name string, line_text string")
    )
    expected = [
        ("20240229.json", "ok", date(2024, 2, 29)),
        *((name, "stray_file", None) for name in invalid_names),
    ]
    assert_rows_equal(parsed_df.select("file_name", "status", "log_date"), expected)


def test_parses_long_line_without_truncation(spark):
    line = json.dumps(
        {"_source": {"Note": '\\"}' * 100_000, "Huge": 10**60, "Contract": "last"}}
    )
    assert_rows_equal(
        parse_lines(make_lines_df(spark, [line])).select("contract"), [("last",)]
    )
    types_df = schema_drift(make_lines_df(spark, [line])).select(
        "member_name", "json_type"
    )
    assert_rows_equal(
        types_df, [("Note", "string"), ("Huge", "integer"), ("Contract", "string")]
    )


# Synthetic replies for keywords a and b, with the expected status and genre for each keyword.
REPLIES = [
    ('{"a":"Drama","b":"Action"}', "answered", "Drama", "answered", "Action"),
    ('Sure: {"a": "Drama"} done', "answered", "Drama", "unanswered", "Other"),
    ('{"a": null, "b": "Zzz"}', "unanswered", "Other", "answered", "Zzz"),
    (
        '{"a":"X","a":"Horror","b":"X","b":1}',
        "answered",
        "Horror",
        "unanswered",
        "Other",
    ),
    ('{"a":["x"],"b":{"b":"x","b":"y"}}', "unanswered", "Other", "unanswered", "Other"),
    ('{"A":"Drama","\\u0062":"3"}', "unanswered", "Other", "answered", "3"),
    ('{"a":"","b":"~$1"}', "answered", "", "answered", "~$1"),
    ("{}", "unanswered", "Other", "unanswered", "Other"),
    (None, "failed", "Other", "failed", "Other"),
    *(
        (reply, "invalid", "Other", "invalid", "Other")
        for reply in (
            *(
                "",
                "no json here",
                "} {",
                '{"a": "Drama", ',
                '{"a":"Drama",}',
                "{'a':'Drama'}",
            ),
            *(
                '{"a":"Drama"} {"b":"x"}',
                '{"a":"Dra\nma"}',
                '{"a":"Drama" /* sure */}',
                '{a:"x"}',
            ),
        )
    ),
]


def make_calls_df(spark, keywords, replies):
    rows = [
        (n, datetime(2022, 7, 1), keywords, reply) for n, reply in enumerate(replies)
    ]
    return spark.createDataFrame(rows, schemas.CLASSIFIER_REPLIES)


def test_decodes_replies_as_strict_json(spark):
    decoded_df = decode_replies(
        make_calls_df(spark, ["a", "b", None, "a"], [case[0] for case in REPLIES])
    )
    expected = [(n, "a", *case[1:3]) for n, case in enumerate(REPLIES)]
    expected += [(n, "b", *case[3:]) for n, case in enumerate(REPLIES)]
    assert_rows_equal(
        decoded_df.select("request_id", "keyword", "status", "genre"), expected
    )
    assert_rows_equal(
        decoded_df.filter("genre = 'Zzz'").select("checked_genre"), [("Other",)]
    )


def test_decodes_replies_for_edge_case_keywords(spark):
    genre_by_keyword = {keyword: f"genre of {keyword}" for keyword in EDGE_CASE_STRINGS}
    replies = [
        json.dumps(genre_by_keyword),
        json.dumps(genre_by_keyword, ensure_ascii=False),
    ]
    decoded_df = decode_replies(make_calls_df(spark, EDGE_CASE_STRINGS, replies))
    assert_rows_equal(
        decoded_df.select("keyword", "genre"), [*genre_by_keyword.items()] * 2
    )
