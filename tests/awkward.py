"""A small synthetic dataset of edge cases and deliberately malformed values."""

import csv
import random
from datetime import datetime, timedelta

from tests.tables import HEADER, to_csv_line, incident, make_line_rows, make_revision

EDGE_CASE_VALUES = {
    "date_text": [
        None,
        "",
        " ",
        "UNKNOWN",
        "3/11/2018 2:30:00 am",
        "03/10/2019 02:00:00 AM",
        "11/04/2018 01:30:00 AM",
        "2/29/2016 12:00:00 aM",
        "02/29/2019 01:00:00 AM",
        "04/31/2015 01:00:00 PM",
        "13/01/2015 01:00:00 PM",
        "00/10/2015 01:00:00 PM",
        "01/00/2015 01:00:00 PM",
        "01/01/0000 01:00:00 PM",
        "01/01/2015 00:10:00 AM",
        "01/01/2015 13:10:00 PM",
        "01/01/2015 01:60:00 PM",
        "01/01/2015 01:00:60 PM",
        "01/01/2015 01:00:00 PM ",
        "01/01/2015 01:00:00 PM\n",
        " 01/01/2015 01:00:00 PM",
        "01/01/2015  1:00:00 PM",
        "01/01/15 01:00:00 PM",
        "01/01/2015",
        "01/01/2015 n/a",
        "０1/01/2015 01:00:00 PM",
        "2015-01-01T13:00:00",
        "05/16/2011 11:59:59 PM",
        "05/17/2011 12:00:00 AM",
        "12/31/2018 12:00:00 PM",
        "01/01/2017 12:05:00 AM",
    ],
    "block": [
        None,
        "",
        "  ",
        "001XX ",
        "001xx n oak st",
        " 001XX  N OAK ST ",
        "001XX N OAK ST",
        "002XX W ÉLM RD",
        "002XX W élm rd",
        '003XX "OLD", MILL\\',
        "004XX Ａ",
        "004XX \U0001d400",
        "N OAK ST",
    ],
    "iucr": [None, "", "110", "031a", "0110 ", "ZZZZ"],
    "arrest": [None, "", " Y ", "YES", "t", "1", "N", "0", "pending", "true\t", "2"],
    "beat": [
        None,
        "",
        " 0111",
        "111",
        "01X1",
        "０１１１",
        "\U0001d7ce111",
        "0111\n",
        "9999",
    ],
    "ward": [None, "", " ", "0", "07", "51"],
    "year_text": [
        None,
        "",
        "2018.0",
        " 2019",
        "n/a",
        "0000",
        "1999",
        "+2018",
        "２０１８",
        "2017",
    ],
    "case_number": [None, "", " ", "SHARED", "shared"],
    "description": ["A, B, C", '3" BLADE', 'long "note", ' * 3_000, "back\\", "строка"],
}

BEATS = [f"01{number}" for number in range(11, 19)]
BLOCKS = [
    f"{number:03d}XX {street}"
    for number in range(6)
    for street in ("N OAK ST", "S FIR AVE")
]

BAD_LINES = [
    "",
    "   ",
    "\t",
    "Export continues below",
    "1,2,3",
    "," * 17,
    "," * 18,
    "," * 19,
    '"' + "," * 18,
    'a"b' + "," * 18,
    '"a"b' + "," * 18,
    ' "a"' + "," * 18,
    '"a""' + "," * 18,
    "," * 18 + "\r",
    "," * 18 + "\n" + "," * 18,
    "ID" + "," * 18,
    HEADER,
    HEADER.lower(),
    "\ufeff" + HEADER,
]


def _generate_incident(rng: random.Random, incident_id: int) -> dict:
    """Generate an incident in one of a few short date ranges, to keep weeks and episodes dense."""
    start = datetime(rng.choice([2009, 2011, 2014, 2015, 2016, 2017, 2018, 2019]), 3, 1)
    event_time = start + timedelta(
        days=rng.randrange(100), hours=rng.choice([0, 2, 9, 12, 23])
    )
    valid_fields = {
        "block": BLOCKS[0] if rng.random() < 0.33 else rng.choice(BLOCKS),
        "iucr": rng.choice(["0110", "031A", "9001", "9002", "9003"]),
        "arrest": rng.choice(["true", "false"]),
        "beat": rng.choice(BEATS),
        "ward": str(rng.randint(1, 4)),
    }
    edge_cases = {
        name: rng.choice(values)
        for name, values in EDGE_CASE_VALUES.items()
        if rng.random() < 0.15
    }
    return incident(incident_id, event_time, **valid_fields | edge_cases)


def _generate_lines(rng: random.Random) -> list[str]:
    lines = []
    for incident_id in range(500):
        record = _generate_incident(rng, incident_id)
        if rng.random() < 0.05:
            record["incident_id"] = rng.choice(
                ["", "-1", "1 ", "１", "9" * 18, "9" * 19]
            )
        line = to_csv_line(
            record, csv.QUOTE_ALL if rng.random() < 0.1 else csv.QUOTE_MINIMAL
        )
        lines += [line[: rng.randrange(len(line))] if rng.random() < 0.05 else line]
    lines += BAD_LINES + lines[:20]
    rng.shuffle(lines)
    return lines


def generate_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate rows for every input table."""
    rng = random.Random(seed)
    incidents = [_generate_incident(rng, incident_id) for incident_id in range(2_000)]
    revisions = [
        make_revision(
            revision_id,
            rng.choice(["add", "add", "amend", "amend", "withdraw", "Withdraw"]),
            _generate_incident(
                rng, 1 if rng.random() < 0.3 else rng.randrange(1_850, 2_100)
            ),
            datetime(2019, 3, 4)
            + timedelta(weeks=rng.randrange(20), seconds=rng.randint(-1, 0)),
        )
        for revision_id in range(500)
    ]
    incidents += incidents[:50] + incidents[:1] * 100
    revisions += revisions[::7]
    rng.shuffle(incidents)
    rng.shuffle(revisions)
    border_beats = [*BEATS, "111", "0999", None]
    return {
        "incidents": incidents,
        "incident_revisions": revisions,
        "incident_lines": make_line_rows(
            usual=[HEADER, *_generate_lines(rng)],
            marked=["\ufeff" + HEADER, *_generate_lines(rng)],
            headless=[
                to_csv_line(incident(1)),
                to_csv_line(incident(2)),
                to_csv_line(incident(1)),
            ],
            starts_blank=["", HEADER, to_csv_line(incident(3)), ""],
            **{"odd name/é=*.csv": [HEADER]},
        ),
        "offence_codes": [
            {"iucr": "0110", "primary_type": "ATTACK"},
            {"iucr": "031A", "primary_type": "ATTACK"},
            {"iucr": "9001", "primary_type": "THEFT"},
        ],
        "beats": [
            {
                "beat": beat,
                "district": district,
                "residents": rng.choice([None, -5, 0, 900, 4000]),
            }
            for beat, district in zip(
                [*BEATS[1:], "0999"], ["001", "002", "001", None] * 2
            )
        ],
        "beat_borders": [
            {"beat": rng.choice(border_beats), "neighbour": rng.choice(border_beats)}
            for _ in range(60)
        ],
    }
