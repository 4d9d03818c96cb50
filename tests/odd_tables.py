"""Small edge-case test tables. All values are synthetic, and malformed values are intentional.

The data is skewed: one contract, user or keyword accounts for a third of the rows. Values have low
cardinality so that ties are common. Dates cover missing months, a year boundary and June in two years.
"""

import json
import random
import unicodedata
from datetime import date, datetime, time, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

TITLES = {
    "đảo hoang lạnh": "Horror",
    "dao hoang lanh": "Drama",
    "đảo hoa vàng nở": "Romance",
    "mùa gió chướng": "Drama",
    "mùa gió về phố": "K Drama",
    "bếp nhỏ vui vẻ": "Comedy",
    "sân cỏ": "Sports",
    "love channel": None,
    "tin": "News",
    "vùng đất lạ": "Fantasy",
    "None": "Music",
    "한글 노래": "K Drama",
    "???": "Other",
}
EDGE_CASE_STRINGS = [
    *(
        "",
        " ",
        "  padded  ",
        "007",
        "None",
        "NULL",
        "\\N",
        "#hash",
        "a,b",
        'say "hi"',
        '"',
        '""',
    ),
    *(
        "back\\slash",
        "ends\\",
        '\\"',
        "two\nlines",
        "\n",
        "cr\rlf\r\n",
        "tab\t",
        "😀",
        "ｗｉｄｅ",
    ),
]
KEYWORDS = [
    *TITLES,
    *EDGE_CASE_STRINGS,
    *(
        "DAO HOANG LANH",
        "daohoanglanh",
        "dao hoang lan",
        "dao hoang lam",
        "dao hoag lam",
    ),
    *(
        "dao hoa",
        "mua gio",
        "mùa",
        "mua gio chuong hd",
        "bnvv",
        "san co",
        "tim",
        "T.I.N",
    ),
    *("VTV3 love", "Master Key", "master  key", "spotter", "한글", "{a}"),
    unicodedata.normalize("NFD", "mùa gió chướng"),
    "dài " * 60,
    "dài " * 60 + "x",
    None,
]
APPS = [
    "CHANNEL",
    "KPlus",
    "VOD",
    "BHD",
    "SPORT",
    "CHILD",
    "RELAX",
    "Kplus",
    " vod",
    "ſport",
    "",
    None,
]
DURATIONS = [None, 0, -5, 1, 1, 2, 2, 5, 2**33]
CONTRACTS = [None, "", " c1", "c1", *(f"C{n}" for n in range(30))]
USERS = [None, "", "007", "7", *(f"{n}0" for n in range(1, 25))]
MALFORMED_LINES = [
    *(
        "",
        " \t",
        "plain text",
        "[]",
        "{}",
        '{"_source":null}',
        '{"_source":"x"}',
        '{"_source":{}}',
    ),
    '{"_source":{"Contract":"C1","TotalDuration":1',
    '{"_source":{"Contract":"C1"}} trailing',
    '{"_source":{"Contract":"C1",}}',
    '{"_source":{"Contract":"C1","TotalDuration":"5"}}',
    '{"_source":{"Contract":"C1","TotalDuration":5.0}}',
    '{"_source":{"Contract":12,"AppName":"V\\u004fD","TotalDuration":3,"Extra":[{"a":true}]}}',
]
REPLY_TEMPLATES = [
    *["%s"] * 6,
    "```json\n%s\n```",
    "Here: %s done",
    "%s {}",
    "%.20s",
    "no json %.0s",
]

_TIMESTAMP_TYPE = pa.timestamp("us")
_STRING_TYPE = pa.string()
_SOURCE_FIELDS = {
    "contract": _STRING_TYPE,
    "app_name": _STRING_TYPE,
    "total_duration": pa.int64(),
    "device": _STRING_TYPE,
}
SCHEMAS = {
    "content_log": {
        "record_id": pa.int64(),
        "log_date": pa.date32(),
        "_source": pa.struct(_SOURCE_FIELDS),
    },
    "content_lines": {
        "line_id": pa.int64(),
        "file_name": _STRING_TYPE,
        "line_text": _STRING_TYPE,
    },
    "search_log": {
        "event_id": pa.int64(),
        "log_date": pa.date32(),
        "searched_at": _TIMESTAMP_TYPE,
        "user_id": _STRING_TYPE,
        "keyword": _STRING_TYPE,
        "platform": _STRING_TYPE,
    },
    "genre_dictionary": {"keyword": _STRING_TYPE, "genre": _STRING_TYPE},
    "classifier_replies": {
        "request_id": pa.int64(),
        "requested_at": _TIMESTAMP_TYPE,
        "keywords": pa.list_(_STRING_TYPE),
        "reply": _STRING_TYPE,
    },
    "keyword_labels": {
        "label_id": pa.int64(),
        "labelled_at": _TIMESTAMP_TYPE,
        "keyword": _STRING_TYPE,
        "genre": _STRING_TYPE,
    },
    "account_links": {
        "user_id": _STRING_TYPE,
        "contract": _STRING_TYPE,
        "linked_at": _TIMESTAMP_TYPE,
    },
}


def write_edge_case_tables(folder: Path, seed: int = 7) -> str:
    rng = random.Random(seed)
    tables = {
        "content_log": _generate_viewing_rows(rng),
        "content_lines": _generate_line_rows(rng),
        "search_log": _generate_search_rows(rng),
        "genre_dictionary": list(TITLES.items()),
        "classifier_replies": _generate_call_rows(rng),
        "keyword_labels": _generate_label_rows(rng),
        "account_links": _generate_link_rows(rng),
    }
    return write_tables(folder, **tables)


def write_tables(folder: Path, **tables: list[tuple]) -> str:
    """Write every table in ``SCHEMAS`` as Parquet. Omitted tables are written with no rows."""
    for name, fields in SCHEMAS.items():
        rows = [dict(zip(fields, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(fields)), folder / f"{name}.parquet"
        )
    return str(folder)


def _days(start_date: str, num_days: int) -> list[date]:
    return [date.fromisoformat(start_date) + timedelta(days=n) for n in range(num_days)]


def _sample_skewed_key(rng: random.Random, hot_key, other_keys: list):
    return (
        hot_key
        if rng.random() < 1 / 3
        else other_keys[int(len(other_keys) * rng.random() ** 1.5)]
    )


def _generate_viewing_rows(rng: random.Random) -> list[tuple]:
    log_dates = (
        _days("2021-12-28", 8) + _days("2022-04-01", 45) + _days("2022-05-17", 45)
    )
    rows = [(-1, date(2022, 4, 1), ("IDLE", "RADIO", None, ""))]
    for _ in range(3000):
        device = rng.choice([None, "", "007", *[f"D{rng.randrange(40_000)}"] * 600])
        contract = _sample_skewed_key(rng, "BULK", CONTRACTS)
        source = (contract, rng.choice(APPS), rng.choice(DURATIONS), device)
        source = None if rng.random() < 0.01 else source
        rows.append((rng.randrange(4000), rng.choice(log_dates), source))
    return rows + rows[:50]


def _generate_line_rows(rng: random.Random) -> list[tuple]:
    file_names = [
        f"{log_date:%Y%m%d}.json"
        for log_date in _days("2022-03-31", 33) + _days("2022-05-04", 1)
    ]
    lines = []
    for file_name in [
        *file_names,
        "20220431.json",
        "20220402.json.tmp",
        "copy_20220403.json",
    ]:
        for _ in range(8):
            values = (
                _sample_skewed_key(rng, "BULK", CONTRACTS),
                rng.choice(APPS),
                rng.choice(DURATIONS),
            )
            source = dict(zip(["Contract", "AppName", "TotalDuration"], values))
            lines.append((file_name, json.dumps({"_source": source})))
        lines += [(file_name, line) for line in rng.sample(MALFORMED_LINES, 3)]
    return [(line_id, *line) for line_id, line in enumerate(lines)]


def _generate_search_rows(rng: random.Random) -> list[tuple]:
    log_dates = (
        _days("2021-06-10", 2) + _days("2021-12-30", 4) + _days("2022-05-25", 12)
    )
    log_dates += _days("2022-06-28", 6) + _days("2022-07-20", 3)
    rows = []
    for _ in range(900):
        log_date = rng.choice(log_dates)
        user_id = _sample_skewed_key(rng, "0000000", USERS)
        event_date = log_date - timedelta(
            days=rng.choice([*[0] * 12, 1, 3, 4, -1, 7000, -300])
        )
        event_time = datetime.combine(
            event_date, time(rng.choice([0, 5, 11, 12, 23]), 59)
        )
        for _ in range(rng.randint(1, 4)):
            event_time += timedelta(
                seconds=rng.choice([0, 30, 60, 120, 120.000001, 1800, 1800.5])
            )
            searched_at = None if rng.random() < 0.02 else event_time
            keyword = _sample_skewed_key(rng, "sân cỏ", KEYWORDS)
            platform = rng.choice([None, "box"])
            rows.append(
                (rng.randrange(6000), log_date, searched_at, user_id, keyword, platform)
            )
    return rows + rows[:60]


def _generate_call_rows(rng: random.Random) -> list[tuple]:
    genre_values = [
        "Drama",
        "Drama",
        "Horror",
        "Other",
        "Fantasy",
        "",
        None,
        3,
        ["Drama"],
        {"a": "b"},
    ]
    rows = []
    for request_id in range(60):
        keywords = rng.choices(KEYWORDS, k=rng.choice([0, 1, 2, 4]))
        payload = {
            keyword: rng.choice(genre_values)
            for keyword in [*keywords[1:], "tin"]
            if keyword
        }
        reply = rng.choice(REPLY_TEMPLATES) % json.dumps(
            payload, ensure_ascii=request_id % 2 == 0
        )
        requested_at = datetime(2022, rng.choice([6, 7, 8]), rng.choice([1, 2]))
        rows.append(
            (
                request_id,
                requested_at,
                keywords,
                None if request_id % 13 == 0 else reply,
            )
        )
    return rows


def _generate_label_rows(rng: random.Random) -> list[tuple]:
    genres = ["Drama", "Horror", "Other", "drama", None]
    timestamps = [datetime(2022, 7, day) for day in (1, 15, 16, 30)]
    return [
        (label_id, *map(rng.choice, (timestamps, KEYWORDS, genres)))
        for label_id in range(120)
    ]


def _generate_link_rows(rng: random.Random) -> list[tuple]:
    timestamps = [
        None,
        datetime(2020, 1, 1),
        datetime(2022, 5, 30, 12),
        datetime(2022, 6, 1, 11, 59),
    ]
    rows = [
        (
            rng.choice(USERS),
            _sample_skewed_key(rng, "BULK", [*CONTRACTS, "NEW"]),
            rng.choice(timestamps),
        )
        for _ in range(30)
    ]
    hot_user_links = [
        ("0000000", f"C{n}", datetime(2022, 5, 26 + n // 2, 12)) for n in range(6)
    ]
    return rows + rows[:3] + hot_user_links
