"""Builders for small test warehouses. All persons, IDs and malformed lines are synthetic."""

import json
import random
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from rollscore.sources.warehouse import BALLOT_ELECTIONS, ROLL

ELECTION_COLUMNS = ROLL.calendar.names
ELECTION_EVE = datetime(2025, 5, 12, tzinfo=timezone.utc)

_TYPES = {
    **dict.fromkeys(
        ["record_id", "county_id", "ballot_id", "update_id", "run_id", "line_no"],
        pa.int64(),
    ),
    **dict.fromkeys(
        ["cast_at", "received_at", "changed_at"], pa.timestamp("us", "UTC")
    ),
    **dict.fromkeys(["linked_on", "election_date"], pa.date32()),
}
_REGISTRATION_COLUMNS = (
    f"county_id party dob reg_date {' '.join(reversed(ELECTION_COLUMNS))}"
)
COLUMNS = {
    "voter_file": f"record_id voter_id precinct first_name last_name address {_REGISTRATION_COLUMNS}",
    "voter_csv_lines": "file_key bucket_name line_no line",
    "run_configs": "run_id config",
    "ballot_records": "ballot_id voter_id county_id election vote_code cast_at received_at",
    "roll_updates": f"update_id voter_id change_type changed_at received_at {_REGISTRATION_COLUMNS}",
    "voter_id_links": "old_voter_id new_voter_id linked_on",
    "elections": "election election_date kind",
    "counties": "county_id county_name state",
}

ELECTIONS = [
    {
        "election": name,
        "election_date": datetime.strptime(name[4:], "%Y%m%d").date(),
        "kind": "any",
    }
    for name in sorted({*ELECTION_COLUMNS, *BALLOT_ELECTIONS})
]
COUNTIES = [
    {"county_id": county_id, "county_name": "Lake", "state": state}
    for county_id, state in enumerate(["North", "North", "South/East"], start=1)
]


def voter(record_id, **values):
    """Return a voter_file row, by default with an old registration date and no vote history."""
    defaults = {"voter_id": f"{record_id:010d}", "county_id": 1, "party": "AMBER"}
    return {
        "record_id": record_id,
        **defaults,
        "dob": "3/4/1970",
        "reg_date": "1/2/2000",
        **values,
    }


def make_ballot(ballot_id, voter_id, vote_code="Y", hour=0, **values):
    """Return a ballot row for the current election, received ``hour`` hours after ELECTION_EVE."""
    timestamps = {
        "cast_at": ELECTION_EVE,
        "received_at": ELECTION_EVE + timedelta(hours=hour),
    }
    defaults = {"county_id": 1, "election": "mun_20250513", "vote_code": vote_code}
    return {
        "ballot_id": ballot_id,
        "voter_id": voter_id,
        **defaults,
        **timestamps,
        **values,
    }


def update(update_id, voter_id, change_type="change", hour=0, **values):
    """Return a roll_updates row."""
    timestamps = {
        "changed_at": ELECTION_EVE + timedelta(hours=hour),
        "received_at": ELECTION_EVE,
    }
    defaults = {"change_type": change_type, "reg_date": "1/2/2000"}
    return {
        "update_id": update_id,
        "voter_id": voter_id,
        **defaults,
        **timestamps,
        **values,
    }


def config(key_pattern="a/*.csv", **overrides):
    """Return a sound run config for files with the header ``id,party,born,since,first,second``."""
    column_names = {"id_field": "id", "party_field": "party"}
    return {
        "voter_file": {"bucket": "rolls-intake", "key_pattern": key_pattern},
        "column_names": {
            **column_names,
            "dob_field": "born",
            "reg_date_field": "since",
        },
        "formats": {"dob": "%m/%d/%Y", "reg_date": "%m/%d/%Y"},
        "vote_histories": {"second": "11-08-2022", "first": "11-03-2020"},
        "voted_values": ["Y"],
        **overrides,
    }


def make_run_configs(configs):
    """Return run_configs rows, numbered from 1, for configs given as mappings or as text."""
    texts = (cfg if isinstance(cfg, str) else json.dumps(cfg) for cfg in configs)
    return [
        {"run_id": run_id, "config": text} for run_id, text in enumerate(texts, start=1)
    ]


def make_csv_lines(files, bucket="rolls-intake"):
    """Return voter_csv_lines rows from a mapping of file key to lines."""
    return [
        {"bucket_name": bucket, "file_key": key, "line_no": line_no, "line": line}
        for key, lines in files.items()
        for line_no, line in enumerate(lines, start=1)
    ]


def write_files(folder, files):
    """Write files under ``folder`` from a mapping of file key to lines."""
    for key, lines in files.items():
        path = Path(folder, key)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")


def table(name, rows):
    """Return rows as an Arrow table with the schema of the named warehouse table."""
    schema = [
        (column, _TYPES.get(column, pa.string())) for column in COLUMNS[name].split()
    ]
    return pa.Table.from_pylist(rows, pa.schema(schema))


def warehouse(folder, **tables):
    """Append a Parquet file to each given table in ``folder`` and return the warehouse path.

    Other tables are created if missing: elections and counties with default rows, the rest empty.
    """
    for name in COLUMNS:
        path = Path(folder, f"{name}.parquet")
        if name in tables or not path.exists():
            path.mkdir(parents=True, exist_ok=True)
            rows = tables.get(
                name, {"elections": ELECTIONS, "counties": COUNTIES}.get(name, [])
            )
            pq.write_table(
                table(name, rows), path / f"{len(list(path.iterdir()))}.parquet"
            )
    return str(folder)


def make_edge_case_tables(seed=7):
    """Return rows for all non-lookup tables, with low cardinality to force duplicates and ties."""
    rng = random.Random(seed)
    ids = [f"{i:010d}" for i in range(260)] + ["0000000000"] * 60 + ["", "null", " 1"]
    voters = [_random_voter(rng, i, rng.choice([*ids, None, None])) for i in range(400)]
    voters += [{**rng.choice(voters[:40]), "record_id": -i} for i in range(1, 60)]
    ballots = [
        make_ballot(
            ballot_id,
            rng.choice([*ids, None, "stranger"]),
            _random_vote_code(rng, 0.7),
            hour=rng.choice([0, 0, 23, 24, 48, 49, 900]),
            election=rng.choice(
                [*BALLOT_ELECTIONS, "mun_20250513", "MUN_20250513", None]
            ),
            county_id=rng.choice([1, 2, None]),
            cast_at=rng.choice(
                [ELECTION_EVE, ELECTION_EVE - timedelta(microseconds=1), None]
            ),
        )
        for ballot_id in range(900)
    ]
    updates = [
        update(
            update_id,
            rng.choice([*ids, "new-1", "new-2"]),
            rng.choice(["add", "change", "remove", "REMOVE"]),
            hour=rng.randrange(3),
            **_random_registration(rng),
        )
        for update_id in range(150)
    ]
    links = [
        {
            "old_voter_id": rng.choice([*ids, None, "gone"]),
            "new_voter_id": rng.choice(ids),
        }
        for _ in range(90)
    ]
    return {
        "voter_file": voters,
        "ballot_records": ballots + rng.choices(ballots, k=80),
        "roll_updates": updates + rng.choices(updates, k=20),
        "voter_id_links": links + links[:5],
        "voter_csv_lines": make_csv_lines(EDGE_CASE_FILES),
        "run_configs": make_run_configs([config("alder/*.csv"), "{"]),
    }


EDGE_CASE_FILES = {
    "alder/a.csv": [
        "VoterID,BirthDate,RegDate",
        "01,1/2/1980,null",
        '"",02/30/1980,"1/2/2003"',
    ],
    "alder/empty.csv": ["VoterID"],
    "alder/deeper/b.csv": ["VoterID", "02"],
    "alder/note.txt": ["not,a", "voter file"],
    "birch/a b+c.csv": [
        "reg.date,voter.id,birth.date,party.code,vh.gen.20201020,vh.gen.20221018_cleaned",
        ',"0,3",1980-1-2,"say ""A""",polls,',
        "2021-01-01,04,,A,,mail",
        "2001-01-01,04,,A,no,early",
        "1/2/2003,05,1980-01-02 ,A,polls,polls",
        '2003-01-02,"06,1980-01-02,A,,',
        "",
    ],
    "cedar/a.csv": [
        "id,born,voter since",
        "07,2-jAN-68,1999",
        "08,29-Feb-00,99",
        "09,1-Jan-69,",
    ],
    "damson/a.csv": [
        "RegDate,VoterID,GEN2024",
        "1/2/2003,10, Y",
        "1/2/2003,10, Y",
        "too,short",
    ],
}


def _random_voter(rng, record_id, voter_id):
    return voter(
        record_id,
        voter_id=voter_id,
        precinct=rng.choice(["P1", "P1", "P1", "p1", "", None]),
        first_name=rng.choice(["Zoë", " ZOË ", "Zoe", "", None]),
        last_name=rng.choice(
            ["Aal", "Al", "aal ", "Åal", "Ala", "A𝔸l", "A", "B", " ", None]
        ),
        address=rng.choice(["1 Élm St", " 1  ÉLM st", "1 Elm St", "NULL", " ", None]),
        **_random_registration(rng),
    )


def _random_registration(rng):
    invalid_dates = [
        None,
        "null",
        "NULL",
        "",
        "02/30/1990",
        "1/2/1990 ",
        "1990-01-02",
        "1/1/0000",
    ]
    registered_on = rng.choice(
        [*ROLL.calendar.dates, *[date(1999, 1, 2)] * 12, date(2031, 1, 1)]
    )
    vote_prob = rng.random()
    history_start = registered_on - timedelta(rng.choice([0, 0, 0, 800]))
    return {
        "county_id": rng.choice([1, 1, 2, 3, 99, None]),
        "party": rng.choice(
            ["AMBER", "COBALT"] * 6 + ["amber", "AMBER ", "", "null", None]
        ),
        "dob": rng.choice(
            ["3/4/1970", "03/04/1970", "1/1/1900", "5/6/0987"] * 6 + invalid_dates
        ),
        "reg_date": rng.choice([f"{registered_on:%m/%d/%Y}"] * 50 + invalid_dates),
        **{
            e.name: _random_vote_code(rng, vote_prob)
            for e in ROLL.calendar
            if e.held_on >= history_start
        },
    }


def _random_vote_code(rng, vote_prob):
    non_vote_codes = [None] * 6 + ["null", "NULL", "", "N", "R", "y", "Y "]
    return rng.choice(["Y", "A", "E"] if rng.random() < vote_prob else non_vote_codes)
