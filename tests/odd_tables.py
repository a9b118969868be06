"""Generate small synthetic input tables consisting mostly of edge-case values.

Each column is sampled independently from its own value list, so rows combine edge cases in many ways.
"""

import json
from collections.abc import Mapping, Sequence
from datetime import date, datetime
from pathlib import Path
from random import Random

from carelake.ml.features import INPUT_TYPES
from tests.helpers import (
    LONG_PAYMENT_NAMES,
    append_input_file,
    page,
    make_payment,
    make_payment_csv,
)

NUMBERS = [
    *"12.50 12.50 7 1.005 -1.005 0.004 3.5e2 +.5 5. 0 -1 999999.995 9999999999999999.99".split(),
    *[
        "$9.10",
        "2,450.75",
        "NaN",
        "Infinity",
        "1d",
        "1e17",
        " 8 ",
        "\t8",
        " ",
        "",
        None,
    ],
]
LOAD_TIMES = [
    datetime(2023, 12, 31, 23, 59, 59),
    datetime(2024, 1, 1),
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 10, 1),
    datetime(2024, 12, 1),
]
ISO_DATES = [
    "1950-03-04",
    "2000-12-31T10:00:00Z",
    "1500-02-28",
    "2023-02-29",
    "1990",
    "",
    None,
]
COMPACT_DATES = [
    "20240101",
    "20240630",
    "20241001",
    "20241231",
    "202410",
    "20240230",
    "",
    None,
]
NAMES = [
    "Acme",
    "Acme",
    "acme",
    " Acme",
    'A, "B"\\\nC\r\nD',
    "Zo\N{SNOWMAN}\U0001f600",
    "",
    None,
]
LINEAGE = {
    "_loaded_at": LOAD_TIMES,
    "_source_file": ["a.csv", "b.csv", None],
    "_row_hash": ["0a", "0b", None],
}
PATIENT_IDS = ["", *(f"p{i}" for i in range(30))]

PAYMENT_VALUES = {
    "record_id": [*["hot"] * 20, *map(str, range(38)), "", None],
    "covered_recipient_npi": [*"1234567", "", None],
    "recipient_state": ["CA", "ca", "NY", "TX", "WA", "OR", " ", "", None],
    "recipient_country": [
        "United States",
        "United States",
        "united states",
        "Peru",
        "",
        None,
    ],
    "paying_manufacturer": NAMES,
    "payment_amount_usd": NUMBERS,
    "date_of_payment": [
        *"1/5/2023 01/05/2023 12/31/2024 2/29/2024 7/4/1500 2/29/2023 2023-01-05 1/5/23".split(),
        *["", None],
    ],
    "payment_count": ["1", "1", "2.5", "one", "99999999999", "", None],
    "payment_nature": ["Meal", "meal", "Grant", "", None],
    "program_year": ["2023", "2.024e3", "n/a", None],
    **LINEAGE,
}
REPORT_VALUES = {
    "primaryid": [*["hot"] * 30, *map(str, range(58)), "", None],
    "caseversion": ["1", "2", "", None],
    "i_f_cod": ["I", "F", "i", "", None],
    **dict.fromkeys(
        ["event_dt", "mfr_dt", "init_fda_dt", "fda_dt", "rept_dt"], COMPACT_DATES
    ),
    "mfr_sndr": NAMES,
    "age": ["17.99", "18", "80", "80.01", "-0.5", "7", " 57 ", "1e6", "old", "", None],
    "age_cod": ["800", "801", "801", "801", "802", "803", "804", "805", "YR", None],
    "age_grp": ["5", " ", "", None],
    "sex": ["0", "1", "2", "M", "", None],
    "wt": NUMBERS,
    "occp_cod": [*"1234567", "", None],
    **dict.fromkeys(
        ["reporter_country", "occr_country"], ["US", "us", "DE", "FR", "NA", "", None]
    ),
    **LINEAGE,
}
PATIENT_VALUES = {
    "birthdate": [*ISO_DATES, *ISO_DATES[:2] * 4],
    "deathdate": [*ISO_DATES, *[None] * 7],
    "first": NAMES,
    "gender": ["F", "M", "f", "", None],
    "race": ["a", "b", None],
    "state": ["MA", "CA", "", None],
    "zip": ["00501", ""],
    **dict.fromkeys(["lat", "lon", "healthcare_coverage"], NUMBERS),
    **dict.fromkeys(
        ["healthcare_expenses", "income"], [*NUMBERS, *["-1", "0", "52000"] * 5]
    ),
    "_source_file": ["patients.csv"],
    "_row_hash": ["0c"],
}
CONDITION_VALUES = {
    "start_dt": ISO_DATES,
    "stop_dt": [*ISO_DATES, *[None] * 7],
    "patient": [*["p1"] * 12, *PATIENT_IDS[:20], "P2", " p2", "nobody", None],
    "code": ["1", "2", "02", "", None],
    "description": [*NAMES, *"abcdef"],
    **LINEAGE,
    "_source_file": ["conditions.csv"],
    "_row_hash": ["0d"],
}
REACTION_VALUES = {
    "report_id": ["r1", "r1", "r2", None],
    "reaction": ["rash", "", None],
    "event_date": ["2024-01", None],
    "age_years": [40, None],
    "serious_flag": ["Y", "N", "y", " Y", None],
    "batch_no": [1, 2, 3, 5, 6],
    "delivered_at": LOAD_TIMES,
}

GOOD = make_payment("1")
QUOTED = make_payment('"2"', physician_last_name='"O""Neil,\r\n\\n"')
PAYMENT_FILES = [
    make_payment_csv(
        GOOD, GOOD, "", QUOTED, "too,few", "," * 16, make_payment("3", "junk")
    )
    + "\n\n",
    "\r\n"
    + make_payment_csv(GOOD, make_payment('""', physician_last_name=" NA ")).replace(
        "\n", "\r\n"
    ),
    make_payment_csv("bad", '"bad,\nstill"'),
    make_payment_csv(),
    "",
    " PROGRAM_YEAR ,extra,Record_Id\nshort\n" + "2024,x,café\n" * 7,
]
LANDED_FILES = {
    "payments": PAYMENT_FILES,
    "reports": [
        'SEX, primaryid ,more\n1,"7",x\n2,8\n,,\n',
        "primaryid,sex\r\n9,NA",
        "primaryid",
    ],
    "patients": ['Id,ADDRESS,zip\np1,"1 Main St\nApt ""B""",00501\np2,,,\n'],
    "conditions": ["STOP,START,PATIENT\n,2020-01-01,p1\n,2020-01-01,p1\n"],
}
REPORT = {
    "safetyreportid": "1",
    "receivedate": "20241001",
    "patient": {"patientsex": 2},
}
PAGES = [
    ("2024q4", page(REPORT, REPORT | {"safetyreportversion": "2", "sender": None})),
    ("24Q4", page(REPORT | {"receivedate": "20250101"}, {"safetyreportid": ""}, {})),
    ("24Q4", json.dumps({"results": [REPORT | {"safetyreportid": 5}]}, indent=2)),
    ("2024q4", page(REPORT | {"safetyreportid": "6", "receivedate": "2024110"})),
    ("2024q1", page(REPORT)[:-1]),
    ("2024q5", page()),
    (None, '{"error": {"code": "NOT_FOUND"}}'),
    ("", ""),
]
QUESTIONS = [
    {"question": "A 57-year-old female patient from DE?"},
    {"question": "a 57 YEAR old   female patient from de", "report_year": 2024},
    {
        "question": "Reports by a physician",
        "reporter_country": "US",
        "report_quarter": 4,
    },
    {"question": "Reports by a lawyer", "reporter_country": "x' OR '1' = '1"},
    {"question": "zzz \N{KELVIN SIGN} \N{SNOWMAN}"},
    *({"question": text} for text in (" ?! ", "", None)),
]


def write_edge_case_tables(folder: Path) -> None:
    """Write all input tables into ``folder``."""
    payment_values = {
        LONG_PAYMENT_NAMES.get(name, name): values
        for name, values in PAYMENT_VALUES.items()
    }
    request_values = {
        name: [0, 1, 1, 5, 70, -1, float("nan") if data_type == "double" else 200, None]
        for name, data_type in INPUT_TYPES.items()
    }
    requests = _sample_rows_with_keys(
        "request_id", range(40), request_values | {"requested_at": LOAD_TIMES}
    )
    tables = {
        "raw_payments": _sample_rows(300, payment_values)
        + _sample_rows(20, payment_values),
        "raw_reports": _sample_rows(300, REPORT_VALUES)
        + _sample_rows(20, REPORT_VALUES),
        "raw_patients": _sample_rows_with_keys("id", PATIENT_IDS, PATIENT_VALUES),
        "raw_conditions": _sample_rows(150, CONDITION_VALUES)
        + _sample_rows(10, CONDITION_VALUES),
        "reaction_batches": _sample_rows(25, REACTION_VALUES),
        "readmission_labels": _sample_rows_with_keys(
            "patient_id",
            [*PATIENT_IDS[:-3], "nobody"],
            {"readmitted": [0, 0, 0, 1, 1, 2, None]},
        ),
        "scoring_requests": requests + requests[:5],
        "analyst_questions": [
            {"question_id": i, **row} for i, row in enumerate(QUESTIONS)
        ],
        "embeddings": _make_embedding_rows(),
        **_make_source_tables(),
    }
    for name, records in tables.items():
        append_input_file(folder, name, *records)


def _sample_rows(n_rows: int, values_by_column: Mapping[str, Sequence]) -> list[dict]:
    """Sample rows from each column's values. A smaller sample is a prefix of a larger one."""
    rng = Random(7)
    return [
        {name: rng.choice(values) for name, values in values_by_column.items()}
        for _ in range(n_rows)
    ]


def _sample_rows_with_keys(
    key_column: str, ids: Sequence, values_by_column: Mapping[str, Sequence]
) -> list[dict]:
    return [
        {key_column: id_, **row}
        for id_, row in zip(ids, _sample_rows(len(ids), values_by_column), strict=True)
    ]


def _make_embedding_rows() -> list[dict]:
    valid_vectors = [[float(i % 5)] * 32 + [i % 3 / 4] * 32 for i in range(20)]
    invalid_vectors = [
        None,
        [],
        [1.0] * 63,
        *([1.0] * 63 + [x] for x in (None, float("nan"), 1e999)),
    ]
    return [
        {"vec_id": i, "embedding": vector, "label": [0, 1, None][i % 3]}
        for i, vector in enumerate(valid_vectors + invalid_vectors)
    ]


def _make_source_tables() -> dict[str, list[dict]]:
    urls = [
        f"https://downloads.payments.example/{i}.csv" for i in range(len(PAYMENT_FILES))
    ]
    entries = [
        {"mediaType": "text/csv", "downloadURL": url}
        for url in [*urls, urls[0], "gone"]
    ]
    distributions = [
        *([entry] for entry in entries),
        [{"mediaType": "TEXT/CSV", "downloadURL": urls[1]}, None, entries[2]],
        [{"mediaType": "text/csv"}, entries[0]],
        [],
    ]
    records = [
        json.dumps({"distribution": distribution}) for distribution in distributions
    ]
    landed_files = [
        (folder, text) for folder, texts in LANDED_FILES.items() for text in texts
    ]
    return {
        "dataset_catalog": [
            {"dataset_id": f"d{i}", "record_json": record}
            for i, record in enumerate([*records, records[0][:-1], None])
        ],
        "payment_exports": [
            {"download_url": url, "content": text.encode("latin-1")}
            for url, text in zip(urls, PAYMENT_FILES, strict=True)
        ],
        "landed_csv": [
            {
                "file_path": f"{folder}/{i}.csv",
                "folder": folder,
                "run_date": date(2024, 10, 31),
                "landed_at": (
                    datetime(2024, 11, 1) if i % 2 else datetime(2024, 10, 31, 23)
                ),
                "content": text,
            }
            for i, (folder, text) in enumerate(landed_files)
        ],
        "report_pages": [
            {
                "page_path": f"{i}.json",
                "quarter_label": label,
                "fetched_at": LOAD_TIMES[-i % 2],
                "body": body,
            }
            for i, (label, body) in enumerate(PAGES)
        ],
    }
