"""Small edge-case datasets: ties, boundary values, hot keys, malformed JSON and unusual locations.

Every value here, including the deliberately corrupted text, is synthetic test data.
"""

import json
from random import Random

from rosterlake.schemas import PLACE
from rosterlake.table.settings import MAX_FILE_BYTES
from tests.support import DEFAULT_PLACE, at

HOT_ID = "7e570000-0000-4000-8000-00000000000A"
# The last two sort differently by code point than by UTF-16 code unit.
IDS = ["", " ", "a", "A", "007", *(f"user-{n}" for n in range(40)), "￮", "😀"]

STORED_PLACES = [
    *[tuple(DEFAULT_PLACE.values())] * 4,
    ("Velmora", "Tamberel", ""),
    ("Velmora", "unknown", "Korvassa"),
    ("Velmora", "unknown", "St__Vok"),
    ("velmora", "001", "Korvassa"),
    ("unknown", "unknown", "unknown"),
    ("Ostrevia", "__HIVE_DEFAULT_PARTITION__", "x" * 300),
]
RAW_PLACES = [
    *STORED_PLACES,
    (None, None, None),
    ("Velmora", None, "Korvassa"),
    ("Velmora", "", "Korvassa"),
    ("Velmora", "unknown", "St. Vok"),
    ("Velmora", "unknown", "St/=Vok"),
    ("Velmora", "Tamberel", "é😀\n"),
]
USER_FIELD_VALUES = {
    "firstname": [None, "", "Ka", "Kai", "Kb", "ka", " Ka", "Jo", "Zoë", "￮", "😀"],
    "lastname": [None, "Rao"],
    "email": [
        None,
        "",
        "no-at-sign",
        "desk@x.example",
        " DESK@x.example ",
        "É@x.example",
    ],
    "phone": [None, "", "n/a", "000-000", "٣٣٣"],
    "dob": [
        *(None, "", "2000-03-15", "2000-03-16", "2004-02-29", "2001-02-29", "2000-3-5"),
        *(
            "1900-01-01",
            "1899-12-31",
            "2025-03-15",
            "2025-03-16",
            "2000-01-01\n",
            "0000-01-01",
        ),
    ],
    "address": [None, "1 Road\nFlat 2", "a\r\nb", 'say "}" \\ \t  ', "x" * 3_000],
    "zipcode": [None, "", "00501", "110001"],
}
TIMESTAMPS = [
    *(at(day, microseconds=micros) for day in (8, 12, 14, 15) for micros in (-1, 0)),
    *(
        at(13, seconds=seconds)
        for seconds in (0, 0.0009, 1.5, 10, 10.001, 600, 3_600, 3_601)
    ),
]

VALUES = [
    '{"id":"a","id":null}',
    '{"id":null,"id":"twice","zipcode":"1","zipcode":501}',
    '{"ID":"upper","nested":{"id":"inner","n":1,"n":2}}',
    ' \t{"\\u0069d":12,"phone":false,"address":{"plot":[1,"}"]},"say \\"hi\\" ":"1"} \r',
    '{"id":"marked","_flawed":"x","":true,"tags":[],"ratio":1.5,"note":"{not an object"}',
    "{}",
    '[{"id":"in-array"}]',
    '"text"',
    "null",
    "-12",
]
MALFORMED_JSON = [
    "",
    " \t",
    "plain words",
    '{"id":"trailed"} #retry',
    '{"id":"first"}{"id":"second"}',
    '{"id":"first"},{"id":"second"}',
    '1,"x"] ignored',
    '{"id":"comma",}',
    '{"id":"cut","city":"Kor',
    '{"id":"deep","address":{"plot":tru},"city":"x"}',
    '{"id":"escape","other":"\\x"}',
    '{"id":"raw\ttab"}',
    "{'id':'single'}",
    '{"id":"nan","zipcode":NaN}',
    '{"id":"zero","zipcode":007}',
    '﻿{"id":"after-mark"}',
]


def make_edge_case_datasets():
    rng = Random(7)
    records = [_make_user(rng, RAW_PLACES) for _ in range(150)]
    return {
        "user_lines": _make_lines(rng, records),
        "user_log": _make_log(rng, records),
        "user_updates": _make_updates(rng),
        "user_versions": _make_versions(rng),
        "table_commits": _make_commits(),
        "table_files": _make_files(rng),
        "city_states": [
            dict(zip(PLACE, place))
            for place in [
                DEFAULT_PLACE.values(),
                ("Velmora", "North", "St. Vok"),
                ("Velmora", "South", "St, Vok"),
                ("Ostrevia", "Far West", "Korvassa"),
            ]
        ],
        "locale_words": [
            {"country": "Velmora", "word_kind": kind, "word": word}
            for kind, word in [
                *[("firstname", "Zoë")] * 2,
                ("firstname", 'Jo "J"'),
                ("street", "Long\nLane"),
                ("domain", "Mail.example"),
            ]
        ],
    }


def _make_user(rng, places):
    user_id = HOT_ID if rng.random() < 1 / 3 else rng.choice(IDS)
    # Limit each user to a few variants to produce duplicate content.
    variant_rng = Random(f"{user_id}/{rng.randrange(3)}")
    fields = {
        name: variant_rng.choice(values) for name, values in USER_FIELD_VALUES.items()
    }
    if user_id.startswith("user-"):
        user_no = int(user_id.removeprefix("user-"))
        fields["email"] = variant_rng.choice([None, f"pair{user_no // 2}@x.example"])
        fields["phone"] = variant_rng.choice(["+1 {}", "(1)-{}"]).format(
            (user_no + 1) // 2
        )
    return {"id": user_id, **fields, **dict(zip(PLACE, rng.choice(places)))}


def _make_lines(rng, records):
    valid_lines = [json.dumps(record, ensure_ascii=False) for record in records]
    files = {
        "￮.jsonl": valid_lines[:90] + VALUES,
        "😀.jsonl": valid_lines[60:] + ["oops"] + valid_lines[:9],
    }
    for i, bad_line in enumerate(MALFORMED_JSON):
        files[f"bad-{i}.jsonl"] = [
            *rng.sample(valid_lines, i % 3),
            bad_line,
            valid_lines[i],
            bad_line,
        ]
    return [
        {"file_name": name, "line_no": 9_000 * position, "line_text": line}
        for name, lines in files.items()
        for position, line in enumerate(lines)
    ]


def _make_log(rng, records):
    json_strings = [json.dumps(record) for record in rng.choices(records[:120], k=260)]
    payloads = [
        text.encode() for text in json_strings + VALUES[1:] + MALFORMED_JSON * 2
    ]
    payloads += [None, None, b"\xc3\x01\xfe", b'{"id":"bytes-after"} \xff']
    rng.shuffle(payloads)
    offsets, rows = {0: 0, 1: 65_530, 7: 2**40}, []
    for payload in payloads:
        partition = rng.choice([0, 0, 1, 7])
        offsets[partition] += rng.choice([1] * 12 + [2, 200_000])
        position = {"log_partition": partition, "log_offset": offsets[partition]}
        rows.append(
            {**position, "log_time": rng.choice(TIMESTAMPS), "msg_value": payload}
        )
    rows.append(
        {
            "log_partition": 9,
            "log_offset": 5,
            "log_time": at(2),
            "msg_value": b'{"id":1}',
        }
    )
    return [{**row, "topic": "users", "time_type": 0} for row in rows]


def _make_updates(rng):
    rows = [
        {
            "update_id": update_id,
            "ingestion_time": rng.choice(TIMESTAMPS),
            **_make_user(rng, RAW_PLACES),
        }
        for update_id in range(200)
    ]
    rows += [
        {**row, "update_id": -1 - row["update_id"], "id": None} for row in rows[:5]
    ]
    return rows + rng.sample(rows, 30)


def _make_versions(rng):
    commit_ids = [commit["commit_id"] for commit in _make_commits()] + [77]
    return [
        {
            "version_id": version_id,
            "commit_id": rng.choice(commit_ids),
            "ingestion_time": rng.choice(TIMESTAMPS),
            **_make_user(rng, STORED_PLACES),
        }
        for version_id in rng.sample(range(-100, 900), 500)
    ]


def _make_commits():
    columns = (
        "commit_id",
        "run_id",
        "batch_no",
        "commit_kind",
        "outcome",
        "finished_at",
    )
    commits = [
        (-1, 1, 0, "delta", "completed", at(2)),
        (2, 1, 1, "delta", "completed", at(8)),
        (3, 1, None, "compaction", "completed", at(8, microseconds=1)),
        (4, 2, 0, "delta", "failed", None),
        (5, 2, 2, "delta", "completed", None),
        (70_000, 2, 3, "delta", "completed", at(12)),
        (70_001, 2, None, "compaction", "completed", at(12, seconds=1)),
        (140_000, 1, 4, "delta", "completed", at(7)),
        (140_001, 2, None, "compaction", "failed", None),
        (140_002, 2, 5, "delta", "inflight", None),
    ]
    return [{**dict(zip(columns, commit)), "started_at": at()} for commit in commits]


def _make_files(rng):
    paths = ["a/b/c"] * 4 + ["a/001/", "//", "a/b", "a/b/c/d", "x=a/b/c", "a/b/c\n", ""]
    sizes = [0, 1, MAX_FILE_BYTES // 2, MAX_FILE_BYTES - 1, MAX_FILE_BYTES]
    commit_ids = [commit["commit_id"] for commit in _make_commits()] + [77, None]
    return [
        {
            "file_id": file_id,
            "partition_path": rng.choice(paths),
            "group_id": rng.choice([None, 0, 0, 0, 0, *range(1, 8)]),
            "file_kind": rng.choice(["base", "base", "delta", "delta", "other"]),
            "commit_id": rng.choice(commit_ids),
            "size_bytes": rng.choice(
                [rng.choice(sizes), rng.randrange(MAX_FILE_BYTES)]
            ),
            "modified_at": rng.choice(TIMESTAMPS),
        }
        for file_id in range(600)
    ]
