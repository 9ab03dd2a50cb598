"""Small synthetic test tables with deliberately corrupted data.

Low-cardinality wallets, amounts and timestamps make ties and boundary cases common. A third of the
payments and facts are duplicates of one row. Timestamps span a month boundary and a DST gap.
"""

import csv
import io
import math
import random
import unicodedata
from datetime import date, datetime, timedelta

from cauriflow import schemas
from cauriflow.functions.times import MONTH_NAMES
from cauriflow.quality.deliveries import EXPECTED_HEADER
from cauriflow.schemas import (
    CANCELLED,
    DEPOSIT,
    FAILURE,
    PENDING,
    SUCCESS,
    TRANSFER,
    WITHDRAWAL,
)
from tests.rows import payment

_DAYS = [datetime(2024, 3, 30), datetime(2024, 3, 31), datetime(2024, 4, 1)] * 4 + [
    datetime(2024, 1, 3),
    datetime(2024, 1, 4),
    datetime(2024, 5, 2),
    datetime(2024, 6, 20),
]
_SECONDS = (0, 0, 1, 59, 60, 61, 600, 601, 1_800, 1_801, 3_599)
_DELAYS = (
    -3_000,
    0,
    0,
    30,
    30,
    30.5,
    30,
    21_600,
    86_400,
    172_800,
    172_800.001,
    366 * 86_400,
)
_BAD_TIMES = (
    None,
    "",
    "2024-02-30 10:15:00",
    "2024-03-31T01:00:00",
    "30/03/2024 01h00",
    "####",
)
_STATUSES = [SUCCESS] * 12 + [FAILURE] * 3 + [PENDING] * 2
_INVALID_STATUSES = [None, "", "succès", unicodedata.normalize("NFD", SUCCESS)]
_ZONES = ["Nordville", "Sudville", "Béréby"] * 3 + [
    None,
    "",
    "Inconnu",
    "bereby ",
    "Nordvile",
    "X",
]
_AMOUNTS = [
    800,
    999,
    1_000,
    1_000,
    1_000,
    1_001,
    1_250,
    1_250,
    20_000,
    150_000,
    250_000,
]
_WALLETS = [1] * 6 + [2, 2, 3, 3, 4, 5, 6, 7, -8, 9_000_000_000_001, None]
_WALLET_REGISTER = [
    (1, "Alpha", "Entreprise", 5_000_000_000, datetime(2024, 3, 31, 2), "Béta"),
    (2, "Béta", "Particulier", None, datetime(2024, 4, 1), None),
    (3, "", "Particulier", 0, datetime(2023, 12, 1), "Gamma"),
    (4, "Gamma", "", 1_000, None, "Alpha"),
    (5, None, None, 20_000, datetime(2024, 7, 1), "Alpha"),
    (-8, "Alpha", "Particulier", 999, datetime(2024, 6, 30, 23, 59, 59), ""),
    (99, "Alpha", "Agent", 7, None, None),
]


def _random_timestamp(choice) -> datetime:
    return choice(_DAYS) + timedelta(
        hours=choice([0, 1, 2, 3, 23]), seconds=choice(_SECONDS)
    )


def _random_transaction_id(choice) -> str | None:
    return choice([None, "", "T0", "T0"] + [f"T{choice(range(500))}"] * 30)


def _random_payment(choice) -> dict:
    event_time = _random_timestamp(choice)
    operator = choice(["Alpha", "Béta", "Gamma"] * 4 + [None, "", "alpha "])
    in_outage = operator == "Béta" and event_time.hour in (23, 0, 1)
    row = payment(
        _random_transaction_id(choice),
        event_time,
        operateur=operator,
        montant_fcfa=choice(_AMOUNTS * 3 + [None, 0, -5, 5_000_000_000]),
        frais_fcfa=choice([None, math.nan, -0.0, 0.0, 1.0, 12.9, -3.7, 203.0, 2_000.5]),
        zone_expediteur=choice(_ZONES),
        zone_beneficiaire=choice(_ZONES),
        id_agent=choice(["A1", "A1", "A2", "A3", "A4", "A9", "SANS_AGENT", "", None]),
        statut=choice(
            [FAILURE] * 4 + [SUCCESS]
            if in_outage
            else _STATUSES * 2 + _INVALID_STATUSES
        ),
        type_transaction=choice(
            [TRANSFER] * 6 + [WITHDRAWAL, WITHDRAWAL, DEPOSIT, "", None]
        ),
        id_expediteur=choice(_WALLETS),
        id_beneficiaire=choice(_WALLETS),
        motif=choice(
            [None] * 9 + ["", " ", 'dit "merci", 🙏', "a\\", "NA", 'é,"' * 3_000]
        ),
        recu_le=event_time + timedelta(seconds=choice(_DELAYS)),
    )
    return row | {"date_heure": choice([row["date_heure"]] * 90 + list(_BAD_TIMES))}


def _random_csv_line(choice, header: list[str]) -> str:
    record = _random_payment(choice) | {"canal": "USSD"}
    record["montant_fcfa"] = choice(
        [record["montant_fcfa"]] * 20 + ["150.0", "1.5", "1 0", "1e3"]
    )
    record["frais_fcfa"] = choice(
        [record["frais_fcfa"]] * 20 + ["12,5", "offert", "#N/A", " 1"]
    )
    fields = [record[name] for name in header]
    buffer = io.StringIO()
    quoting = choice([csv.QUOTE_MINIMAL] * 4 + [csv.QUOTE_ALL])
    writer = csv.writer(buffer, quoting=quoting, lineterminator="")
    writer.writerow(
        choice([fields] * 20 + [fields[:5], [*fields, ""], [*fields, "x", "y"], header])
    )
    return choice([buffer.getvalue()] * 30 + ["", "  "])


def _random_csv_files(choice) -> list[tuple]:
    default_header = list(EXPECTED_HEADER)
    file_specs = {
        "usual.csv": ("", default_header, 120),
        "marked é.csv": ("\ufeff", default_header, 40),
        "_reordered.csv": ("", default_header[::-1], 40),
        "wider.csv": ("", [*default_header, "canal"], 40),
        "narrower.csv": (
            "",
            [name for name in default_header if name != "id_agent"],
            40,
        ),
        "only-header.csv": ("", default_header, 0),
    }
    rows = []
    for file_name, (bom, header, row_count) in file_specs.items():
        lines = [
            bom + ",".join(header),
            *(_random_csv_line(choice, header) for _ in range(row_count)),
        ]
        rows += [
            (file_name, line_number, line)
            for line_number, line in enumerate(lines, start=1)
        ]
    return rows


def _random_fact(choice) -> tuple:
    return (
        _random_transaction_id(choice),
        choice([1, 1, 2, 3, 4, None, choice(range(6, 300))]),
        choice([1, 2, 3, 4, 5, 6, None, 20240401]),
        choice([1, 1, 2, 3, 4, 5, None, choice(range(7, 300))]),
        choice(_AMOUNTS + [None, -1_000]),
        choice(_STATUSES + _INVALID_STATUSES + [CANCELLED]),
    )


def _random_notice(choice, notice_id: int) -> tuple:
    issued_at = _random_timestamp(choice)
    status = choice(
        [SUCCESS, SUCCESS, FAILURE, CANCELLED, PENDING] * 2 + _INVALID_STATUSES
    )
    return (
        notice_id,
        _random_transaction_id(choice),
        status,
        issued_at,
        issued_at + timedelta(seconds=choice([0, 30, 86_400])),
    )


def _random_agent_change(choice, change_id: int) -> tuple:
    attributes = choice(["Nordville"] * 4 + [None]), choice(
        ["Kiosque"] * 3 + ["Agence", None]
    )
    return (
        change_id,
        choice(["A1", "A1", "A2", "A3"]),
        _random_timestamp(choice),
        *attributes,
        choice([True, True, False]),
    )


def generate_edge_case_tables(seed: int = 7) -> dict[str, list]:
    rng = random.Random(seed)
    choice = rng.choice
    days = [
        date(2023, 3, 31),
        date(2024, 2, 29),
        *(date(2024, 3, day) for day in (1, 24, 30, 31)),
    ]
    notices = [_random_notice(choice, notice_id) for notice_id in range(700)]
    tables = {
        schemas.RAW: [_random_payment(choice) for _ in range(1_200)]
        + [payment("T0", _DAYS[0])] * 600,
        schemas.CSV_LINES: _random_csv_files(choice),
        schemas.FACTS: [_random_fact(choice) for _ in range(400)]
        + [("T900", 1, 1, 1, 5, SUCCESS)] * 200,
        schemas.OPERATORS: [
            (1, "Alpha"),
            (2, "Béta"),
            (3, "Alpha"),
            (4, "Zêta"),
            (5, "Unused"),
        ],
        schemas.DATES: [
            (key, day.month, MONTH_NAMES[day.month - 1], day)
            for key, day in enumerate(days, 1)
        ],
        schemas.ZONES: [
            (1, "Nordville", "Nord"),
            (2, "Nordville", "Nord"),
            (3, "Sudville", "Est"),
            (4, "Sudville", "Ouest"),
            (5, "Inconnu", None),
            (6, "Unused", "Nord"),
        ],
        schemas.REGIONS: [
            ("Nordville", "Nord"),
            ("Sudville", "Sud"),
            ("Béréby", None),
            ("Y", ""),
        ],
        schemas.NOTICES: notices + notices[:30],
        schemas.AGENT_LOG: [
            _random_agent_change(choice, change_id) for change_id in range(60)
        ],
        schemas.INVESTIGATIONS: [
            (
                investigation_id,
                f"T{choice(range(1, 520))}",
                _random_timestamp(choice),
                choice([True, None] + [False] * 8),
            )
            for investigation_id in range(120)
        ],
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables | {schemas.WALLETS: _WALLET_REGISTER}
