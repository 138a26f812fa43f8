"""Synthetic, deliberately malformed landed files for a single feed day."""

import json
from datetime import date

from tests.tables import make_landed_file

EDGE_CASE_DAY = date(2024, 1, 10)
_START_MS = 1704888000000
_PROGRAMME = json.dumps(
    {
        "programme": {
            "sessions": [
                {
                    "datesession": _START_MS,
                    "numsession": 7,
                    "location": "",
                    "events": None,
                },
                {
                    "numsession": 1.0,
                    "weather": "sleet",
                    "events": [
                        {
                            "numsession": 1,
                            "numOrder": 1,
                            "start_time": _START_MS + 999,
                            "timezoneOffset": 3600000,
                        },
                        {
                            "numsession": 1,
                            "numOrdre": 2,
                            "numOrder": 9,
                            "start_time": "soon",
                            "operations": [],
                        },
                        {
                            "numsession": 1,
                            "numOrdre": 2,
                            "observation_type": "",
                            "status": "finish",
                        },
                        {
                            "numsession": 5,
                            "numOrdre": 1,
                            "condition_metric": {"valeurMesure": "3,5"},
                        },
                        {
                            "numsession": 1,
                            "condition_metric": {"valeurMesure": "1d"},
                            "observation_type": 'a,"\r\n ',
                        },
                    ],
                },
                {"numsession": 1},
            ]
        }
    }
)
_AMOUNT_HEADER = "listeCombinaisons,updateTimeOffset,typeoperation,updateTime,numerosession,numeroCourse,collected_at"
_AMOUNT_CELLS = (
    "[3, 'NP']: 500",
    "[]: None",
    "[2.0]: 7.0",
    "['others']: 1",
    "[2.5]: 1",
    "[99999999999]: 1",
    "[1: 5",
)
_AMOUNTS = "".join(
    f"\n\"{{'combinaison': {members}, 'totaltransaction_value': {amount}}}\","
    f"3600000,option_type_B,{_START_MS},1,1,1704888001.5"
    for members, amount in (cell.split(": ") for cell in _AMOUNT_CELLS)
)
_RATE_HEADER = "return_rate,live_update_ts,dateMajDirect,collected_at,FEED,feed"
_PAYOUTS = [
    {
        "typeoperation": "x",
        "return_rates": [
            {"combinaison": [" 1", None, "NP"], "rate": 2},
            {"combinaison": []},
        ],
    },
    {"return_rates": None},
    {"adjusted_value": "yes", "return_rates": [{}]},
]
_FILES = [
    ("programme", "torn.json", _PROGRAMME[:-1]),
    ("programme", "20240110.json", _PROGRAMME),
    ("programme", "trailing.json", _PROGRAMME + "}"),
    ("programme", "list.json", f"[{_PROGRAMME}]"),
    (
        "roster",
        "Z1F1.csv",
        '\ufeffsubject,num_service,result_order\r\n" A, ""B""\r\nC",3.0,2.5\r\n\r\nD,3,1,x\r\nE',
    ),
    (
        "roster",
        "R01C2.csv",
        "\n,num_service,num_service,metric_A_return_rate\n0,1,2,inf\n1,3000000000,2,1e1\n,,,\n",
    ),
    (
        "roster",
        "Z9F9.csv",
        'num_service,subject\n1,"never closed, so it runs\nto the end',
    ),
    ("roster", "Z1C1.csv", "num_service\n1\n"),
    ("roster", "Z1F1.csv\n", "num_service\n1\n"),
    ("roster", "Z1F3.csv", None),
    ("payouts", "Z1F1.json", json.dumps(_PAYOUTS)),
    ("payouts", "Z1F2.json", json.dumps(_PAYOUTS[0])),
    ("amounts", "Z1F1.csv", f"{_AMOUNT_HEADER}{_AMOUNTS}\n,3600000\n"),
    (
        "amounts",
        "Z1F2.csv",
        f"updateTime,updateTimeOffset\n{_START_MS - 1},7200000\n{_START_MS - 1},0\n{_START_MS - 2},\n",
    ),
    ("rates", "Z1F1.csv", f"{_RATE_HEADER}\nnan,,{_START_MS},1,a,b\n2,{_START_MS},5"),
    ("rates", "Z1F2.csv", "<html><body>busy</body></html>"),
    ("rates", "Z1F3.csv", ',collected_at,"a,""b"""\n0,1," x\r\ny "\n'),
    ("flags", "Z1F1_1704888000.99.csv", "available_flag,other\n\nTRUE,1\nFalse,2\n"),
    ("flags", "R1C1_1704888060.csv", 'other,available_flag\n"a\nb",false'),
    ("flags", "Z1F1_1704888070.csv", "other,available_flag\n1\n"),
    ("flags", "Z1F1_1704888080.csv", "available_flag\n\n"),
    ("flags", "Z1F1.csv", "available_flag\nTrue\n"),
]
EDGE_CASE_FILES = [
    make_landed_file(file_id, *file, day=EDGE_CASE_DAY)
    for file_id, file in enumerate(_FILES, 1)
]
