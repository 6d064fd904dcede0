"""Generate a snapshot of edge cases. All data, including the corrupted text, is synthetic."""

from __future__ import annotations

import json
from datetime import datetime, timedelta
from random import Random

from tests.builders import HEADER, object_rows, utc

IDS = [
    None,
    "",
    " ",
    "007",
    "7",
    "7 ",
    "r-1",
    "R-1",
    "00000000000",
    "00000000000",
    "é",
    "\U0001f321",
    "\uffee",
    "a:1",
]

TIMES = [
    None,
    "",
    "1743291000",
    "174329100",
    "1743291000\n",
    "2025-03-30T00:59:59Z",
    "2025-03-30 01:00:00",
    "2025-03-30T01:30:00.5Z",
    "2025-03-29T22:59:59.999999Z",
    "2025-03-29T23:00:00.0000001Z",
    "2025-03-30T23:30:00+02:00",
    "2025-03-30T00:00:00-18:00",
    "2025-03-30T00:00:00+18:01",
    "2025-03-30T00:00:00+01:60",
    "2025-03-30T24:00:00Z",
    "2025-03-30T23:59:60Z",
    "2025-02-29T10:00:00Z",
    "2024-02-29T10:00:00-00:00",
    "0000-01-01T00:00:00Z",
    "1969-12-31T22:59:59.5Z",
    "2099-01-01 00:00:00",
    "2025-03-30t10:00:00z",
    " 2025-03-30T10:00:00Z",
    "2025-03-30T10:00",
    "2025-03-30",
    "٢٠٢٥-03-30T10:00:00Z",
]

JSON_TEXTS = [
    None,
    "",
    "{}",
    "{ }",
    "12.5",
    "null",
    '"text"',
    '[{"device":"cam-1"}]',
    '{"device":"cam-000003"',
    "{'device':'cam-000003'}",
    '{"device":"cam-000003"} trailing',
    '{"device":"cam-1"}{"device":"cam-2"}',
    '{"device":"cam-1"},1] {}',
    '{"device":"cam-1",}',
    '{"device":"cam-1", }',
    '{"points":[1,],"status":"ok"}',
    ' {"device" : "cam-1",\n"status":\t"ok","value":\n1}\r\n',
    '{"device":"cam-1","status":"ok","value":2.5\n}',
    '{"device":"cam-00000\\u0033"}',
    '{"dev\\u0069ce":"cam-2","fx":1,"fy":1,"cx":1,"cy":1}',
    '{"device":"cam-000003","device":"cam-1"}',
    '{"device":"cam-1","device":5,"value":1,"value":"2"}',
    '{"inner":{"device":"cam-000003","a":1,"a":2},"status":"error"}',
    '{"note":"\\"device\\":\\"cam-9\\"","Device":"cam-8"}',
    '{"note":"device","x":":","my device":"cam-7"}',
    '{"device":"","status":"","model":""}',
    '{"device":"a,b}","status":"OK","value":true,"confidence":null}',
    '{"device":"tab\there"}',
    '{"status":"ok","value":NaN}',
    '{"status":"ok","value":1e999,"confidence":1e-999,"model":"v1"}',
    '{"status":"ok","value":01}',
    '{"status":"ok","value":1.}',
    '{"status":"ok","value":-0.0,"confidence":1E+2,"model":"v1"}',
    '{"status":"low","value":"7.5","confidence":123456789012345678901234567890123456789012}',
    '{"points":[],"value":[1],"status":["ok"]}',
    '{"points":[[1,2],[3,4],"x,]"],"confidence":0.1234567890123456789}',
    '{"points":[{"x":1},[[[2]]]]}',
    '{"points":"[1,2]"}',
    '{"device":"cam-2","fx":-0.0,"fy":1.0,"cx":1e0,"cy":1}',
    '{"device":"cam-2","fx":0,"fy":1,"cx":1,"cy":1.00}',
]

CSV_BODIES = [
    b"",
    b"\n\r\n",
    b"\xef\xbb\xbf",
    b"\xef\xbb\xbf\xef\xbb\xbfrecord_id\n1",
    b"record_id\n\xff\n",
    b"record_id\n\xed\xa0\x80\n",
    b'record_id\n"never closed\n1\n',
    b'record_id\n"a""',
    HEADER.encode(),
    b"record_id;timestamp\n1;2\n",
    b'\xef\xbb\xbf"record_id",results\r\n\r\n007,"a\r\nb"\r\n',
    b'results,,record_id,record_id,operator\n"x"y"z",u,1,2,ann\n,,,,\n""\n \n1,2,3,4,5,6\n',
    b'record_id,results\na"b,"c""d"\nNA,"None"\n"N"A,\\"\n',
    b'record_id,results\na\rb,c\r\r\n"d\r\r\ne",\x00\n#f, g \n\xef\xbb\xbfh,\\\nlast,end\r',
    b"NA,timestamp, results,intrinsics\n1,+12,3,1.50\n2,-7,4,2\n",
    b",".join(b"c%d" % n for n in range(90)) + b",record_id\n" + b"," * 90 + b"wide\n",
    HEADER.encode() + b'long,,,"' + b'""x,\n' * 20_000 + b'"\n',
]

FOLDERS = [
    "uploads/",
    "uploads/a/",
    "uploads/a/b/",
    "uploads/a/b/c/",
    "uploads/a-b/",
    "uploads/site/a/",
    "uploads/site/out/",
    "uploads/other/out/",
    "uploads/_hidden/",
    "uploads/.dot/x y%2F[1]={z}*/",
    "uploads/計測\U0001f321/",
    "uploads/it's a \\ trap/",
    "uploads/gap//deep/",
    "uploads//",
    "uploads/../up/",
    "uploads/line\nbreak/",
    "uploads/" + "n" * 400 + "/",
    "Uploads/a/",
    "tmp/uploads/a/",
    "",
]
NAMES = [
    "intrinsics.json",
    "INTRINSICS.JSON",
    "data.csv",
    "Data.CSV",
    "olddata.csv",
    "intrinsics.json.tmp",
    "_ok",
    "b",
    "",
]
BOUNDARY_TIMES = [
    "2025-03-28T22:59:59.999999",
    "2025-03-28T23:00:00",
    "2025-03-30T01:00:00",
    "2025-03-30T21:59:00",
]
BOUNDARY_TIMES += [
    "2025-03-30T21:59:00.000001",
    "2025-03-30T22:00:00",
    "2025-04-06T00:00:00",
]
STATUSES = ["SUCCESS", "SUCCESS", "FAILURE", "FAILURE", "QUEUED", "success"]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    rng = Random(seed)
    records = [_random_record(rng) for _ in range(260)]
    uploads = _random_uploads(rng, records)
    days = [
        (2024, 12, 19),
        (2024, 12, 20),
        (2025, 1, 10),
        (2025, 1, 11),
        (2025, 3, 26),
        (2025, 3, 29),
        (2025, 3, 30),
    ]
    lake_records = [(*rng.choice(records), *rng.choice(days)) for _ in range(900)]
    lake_records += [("kept", None, None, None, 2025, 3, 20)] * 6 + [
        (None, None, None, None, 2025, 3, 20)
    ] * 4
    lake_records += [("only", None, '{"device":"cam-000003"}', None, 2025, 4, 9)]
    silver_records = [
        (*rng.choice(records), *rng.choice([*days[-3:], (2025, 4, 2)]))
        for _ in range(200)
    ]
    return {
        "upload_objects": object_rows(uploads),
        "bronze_objects": object_rows(_random_bronze_files(rng, records, uploads)),
        "lake_records": lake_records,
        "silver_records": silver_records + lake_records[-11:],
        "upload_events": _random_notices(rng),
        "ingest_runs": [_random_ingest_run(rng, run_id) for run_id in range(70)],
        "consolidation_runs": [
            (run_id, "manual", rng.choice([0, 0, -1, -3, -17]), *_random_run_times(rng))
            for run_id in range(40)
        ],
    }


def _random_record(rng: Random) -> tuple:
    if rng.random() < 0.5:
        return (
            rng.choice(IDS),
            rng.choice(TIMES),
            rng.choice(JSON_TEXTS),
            rng.choice(JSON_TEXTS),
        )
    timestamp = utc("2025-03-29T20:00:00") + timedelta(
        minutes=rng.choice([3, 30]) * rng.randrange(40)
    )
    calibration = {
        "device": rng.choice(["cam-1", "cam-1", "cam-2"]),
        "fx": rng.choice([1, 1, 1, 2.5, 900]),
    }
    result = {
        "status": rng.choice(["ok"] * 5 + ["error"]),
        "value": rng.choice([1, 2, 2, 3, 4.5, 5, -999]),
    }
    return (
        rng.choice(IDS),
        timestamp.isoformat(),
        json.dumps(calibration | {"fy": rng.choice([1] * 9 + [7]), "cx": 1, "cy": 1}),
        json.dumps(result | {"model": "v1"}),
    )


def _random_boundary_time(rng: Random) -> datetime:
    return utc(rng.choice(BOUNDARY_TIMES))


def _random_body(rng: Random, file_name: str, records: list[tuple]) -> bytes:
    if "intrinsics" in file_name.lower():
        return rng.choice(
            [
                b"\xff{}",
                (rng.choice(records)[2] or "").encode(),
                b'{"device":"cam-1","fx":1}',
            ]
        )
    rows = [rng.choice(records) for _ in range(rng.randrange(6))]
    lines = [
        ",".join('"' + (cell or "").replace('"', '""') + '"' for cell in row)
        for row in rows
    ]
    return (
        (HEADER + "\n".join(lines)).encode()
        if file_name.lower().endswith(".csv")
        else b""
    )


def _random_uploads(rng: Random, records: list[tuple]) -> dict:
    keys = [
        (folder, name)
        for folder in FOLDERS
        for name in NAMES
        if rng.random() < 0.5 and folder + name
    ]
    keys += [(folder, NAMES[0]) for folder in FOLDERS[:4]]
    return {
        folder + name: (_random_body(rng, name, records), _random_boundary_time(rng))
        for folder, name in keys
    }


def _random_bronze_files(rng: Random, records: list[tuple], uploads: dict) -> dict:
    files = {
        f"data/2025/03/{28 + n % 4}/odd{n}_0000aa/data.csv": body
        for n, body in enumerate(CSV_BODIES)
    }
    for day in [
        "2025/03/28",
        "2025/03/29",
        "2025/03/30",
        "2025/03/31",
        "2025/02/30",
        "2025/3/30",
        "2025-03-30",
    ]:
        for folder in [
            "",
            "x_12ab34/",
            "x_12ab34/inner/",
            "é_ffffff/",
            "_consolidated/",
        ]:
            for name in rng.sample(NAMES, 4):
                files[f"data/{day}/{folder}{name}"] = _random_body(rng, name, records)
        for key, (body, _) in uploads.items():
            if key.startswith("uploads/a/") and rng.random() < 0.7:
                files[
                    f"data/{day}/a_{rng.choice(['00ff00', '00FF00', '123456'])}/{key[10:]}"
                ] = body
    files |= {
        "data/2025/03/20/loaded_000000/data.csv": b"record_id,results\nkept,\nkept,NA\n,\n",
        "data/2025/03/20/broken_000000/data.csv": b'"',
        "data/2025/03/20/loaded_000000/frame.jpg": b"jpg",
        "data/2025/03/22/none_000000/notes.txt": b"no data file on this day",
        "data/2025/03/24/unreadable_000000/data.csv": b"\xff",
        "data/2025/03/26/headers_000000/data.csv": HEADER.encode(),
        "data/2025/03/30/_consolidated/data_consolidated.csv": (
            HEADER + "stale,,,\n"
        ).encode(),
    }
    return {key: (body, _random_boundary_time(rng)) for key, body in files.items()}


def _random_notices(rng: Random) -> list[tuple]:
    events = []
    for event_id in range(900):
        offset = timedelta(minutes=5 * rng.randrange(30), microseconds=rng.randrange(2))
        event_time = utc("2025-03-28T22:00:00") + offset
        key = rng.choice(FOLDERS) + rng.choice(NAMES)
        events.append(
            (
                event_id,
                rng.choice(["created"] * 4 + ["removed", "test"]),
                rng.choice([key] * 20 + [None]),
                rng.choice([None, 0, 5, 70]),
                event_time,
                event_time + timedelta(minutes=rng.choice([0, 10, 11])),
            )
        )
    return events + rng.sample(events, 100)


def _random_run_times(rng: Random) -> tuple:
    created_at = _random_boundary_time(rng)
    started_at = created_at + timedelta(minutes=rng.choice([-1, 0, 1, 60, 600]))
    ended_at = started_at + timedelta(seconds=rng.choice([-1, 0, 2.5, 90]))
    return (
        rng.choice(STATUSES),
        created_at,
        rng.choice([started_at] * 4 + [None]),
        rng.choice([ended_at] * 4 + [None]),
    )


def _random_ingest_run(rng: Random, run_id: int) -> tuple:
    prefix = rng.choice(
        [*FOLDERS[1:], None, "uploads/a", "uploads/si", "uploads/gone/"]
    )
    run_key = rng.choice([None, None, None, f"ingest_{prefix}"])
    return run_id, run_key, prefix, rng.choice(TIMES[:12]), *_random_run_times(rng)
