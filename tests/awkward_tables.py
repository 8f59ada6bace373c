"""Small tables of edge-case rows. All people, diagnoses and corrupted lines are synthetic."""

import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import numpy as np

from shoal.sources.conditions import HEADER_LINE
from shoal.sources.features import build_wide_schema
from shoal.sources.tables import SCHEMAS
from tests.support import write_parquet

MEAN_COLUMNS = [f"mfcc__mean__{number:02d}" for number in range(1, 17)]
NAN, INF = float("nan"), float("inf")

FRIEND_LISTS = [
    ("1", "2,3,9,10,100"),
    ("1", "2,3,9,10,100"),
    ("1", "é,\U0001f600,￮"),
    ("2", "1,3,,4,4"),
    ("3", "1,2,3, 4"),
    ("4", "2,ghost"),
    ("9", "1"),
    ("10", "1,9"),
    ("100", ",1,"),
    ("é", "1"),
    ("\U0001f600", "1"),
    ("￮", "1"),
    ("tab\tbed", "1,line\nend"),
    ("line\nend", "1"),
    ("alone", ""),
    ("nothing", None),
    ("selfish", "selfish"),
    (None, "1,2"),
    ("", "1,2"),
    ("hub", ",".join(f"fan{n}" for n in range(51))),
    ("almost", ",".join(f"fan{n}" for n in range(50))),
    *((f"fan{n}", "hub,almost" if n % 4 else "hub") for n in range(51)),
]

ADJACENCY_TEXT = [
    "1\t2,4",
    "1\t3",
    "2\t",
    "new\t1,,1, 2",
    "no tab",
    "a\tb\tc",
    "\t1",
    "",
    "\t",
    "9\t",
    "1\t9,10",
]

CONDITION_TEXT = [
    HEADER_LINE,
    "2025-01-01,2025-01-09,p1,e1,1,Made-up ache, left side",
    "2025-01-01,2025-01-10,p1,e1,1,Made-up ache",
    "2025-02-30,2025-1-5,p2,, 2 ,",
    "0000-01-01, 2025-01-01,p2,,007",
    '2025-01-01,,"p,3",e9,4,Quoted',
    "2025-01-01,,,e1,1,No patient",
    "2025-01-01,,p1,e1,-1,Signed code",
    "2025-01-01,,p1,e1,1234567890123456789,Overlong code",
    "2025-01-01,,p1,e1,١,Other digits",
    "2025-01-01,,p1,e1,1\n",
    "2025-01-01,,p1,e1",
    "",
    HEADER_LINE,
    *(
        f",,new{patient},,{code},"
        for patient in range(4)
        for code in (1, 2, 77)[: patient + 1]
    ),
    *(f",,p{patient},later,{code}," for patient in range(6) for code in (4, 77)),
]

GENRE_TEXTS = [
    "[1, 2]",
    "[1,1,2]",
    " [ 2 ,\n3 ] ",
    "[4]",
    "[5, 6, 1]",
    "[99, 1, 2]",
    "[-7]",
    "[]",
    "",
    None,
    "[1, 2",
    "['Rock']",
    "[1.0]",
    "[01]",
    "[1,]",
    "[null]",
    "[1] x",
    "[3000000000, 1]",
    "[1, 2, 3]",
]

GENRES = [
    (1, "Rock"),
    (2, "rock"),
    (3, "Rock"),
    (4, None),
    (5, ' "Odd", \ntitle'),
    (6, ""),
]

TRACK_FILES = [
    ',set,track,track,track\n,subset,genres,information,title\ntrack_id,,,,\n1,small,"[1, 2]","a,\n\n7,""b""\n",""\n'
    '1,small,[3],,"Say ""hi"""\nx,small,[1],,Skipped\n\n"2", large ,[3000000000],"one\ntwo","three\nfour"\n3',
    ',track,"track",track\n,title,"ti\ntle",title\n4,First,Other,Second\n5,,,\n6,12" mix\n7,"a"b"\n8,Last',
    ",set",
]


def _make_delivery_rows(lines: list[str]) -> list[tuple]:
    """Assign line IDs and timestamps, some tied or out of order, and duplicate every third row."""
    start = datetime(2025, 1, 1, 23, tzinfo=UTC)
    rows = [
        (line_id, start + timedelta(hours=(9 - line_id // 3) % 7), line)
        for line_id, line in enumerate(lines)
    ]
    return rows + rows[::3]


def _make_condition_rows() -> list[tuple]:
    rng = random.Random(1)
    codes = [1, 2, 3, 4, 10, 9, -5, 2**40, 2**62]
    descriptions = [
        "Made-up ache",
        "made-up ache",
        "Made-up ache ",
        "Écho, made up",
        None,
    ]
    rows = [
        (
            rng.choice([date(2020, 1, 1), date(2021, 12, 31), None]),
            None,
            patient,
            rng.choice(["e1", None]),
            code,
            None if code == 9 else rng.choice(descriptions),
        )
        for patient in ["", " ", "P1", "a,b", *(f"p{i}" for i in range(24))]
        for code in rng.choices(
            codes, weights=range(len(codes), 0, -1), k=rng.randint(1, 9)
        )
    ]
    duplicates = [
        (None, None, "p1", "e1", 1, None),
        (None, None, "p2", None, 2, None),
    ] * 2
    return [
        *rows,
        *duplicates,
        (None, None, None, "e1", 1, "No patient"),
        (None, None, "new0", "e1", None, "No code"),
    ]


def _make_feature_rows() -> list[tuple]:
    """Build three loose clusters, identical constant vectors, an outlier and vectors with null or non-finite values."""
    rng = np.random.default_rng(2)
    vectors = [(rng.normal(size=16) + 4 * (i % 3)).round(3).tolist() for i in range(60)]
    vectors += [[0.1] * 16] * 7 + [[900.0] * 16]
    vectors += [
        [invalid_value] + [1.0] * 15 for invalid_value in (None, NAN, INF, -INF)
    ] + [[None] * 16]
    extreme_id_rows = [(2**62, None, *vectors[0]), (-4, None, *vectors[1])]
    return [
        (track_id, NAN, *vector) for track_id, vector in enumerate(vectors)
    ] + extreme_id_rows


def _make_track_rows() -> list[tuple]:
    subsets = ["small", "small", "large", "Small", "small ", None, "small"]
    labels = ["Rock", "rock", "Jazz"]
    return [
        (
            track_id,
            subsets[track_id % len(subsets)],
            None,
            (
                "Rare"
                if track_id == 40
                else labels[track_id % 3] if track_id < 30 else None
            ),
            GENRE_TEXTS[track_id % len(GENRE_TEXTS)],
            '<p>"made\nup"</p>' if track_id % 5 == 0 else None,
            None if track_id % 9 == 0 else f'Take, "{track_id}"',
        )
        for track_id in [*range(2, 72), 500, -4]
    ]


def _make_member_rows() -> list[tuple]:
    rows = [(10 * (track_id % 3) + track_id // 24, track_id) for track_id in range(45)]
    rows += [
        (30, 60),
        (30, 61),
        (30, 62),
        (30, 63),
        (31, 45),
        (31, 48),
        (31, 0),
        (32, 46),
        (-1, 47),
        (-1, 50),
    ]
    return [*rows, (0, 3), (0, 3), (10, 3), (10, 68), (10, -4), (2**40, 999)]


def _make_feature_files() -> list[str]:
    def make_headers(names: list[str]) -> list[str]:
        levels = zip(
            ("feature", "statistics", "number"), *(name.split("__") for name in names)
        )
        return [",".join(level) for level in levels]

    def make_record(track_id: str, first_value: str = "1.5") -> str:
        return ",".join([track_id, first_value, *map(str, range(17))])

    edge_case_values = [
        "1e3",
        "-.5",
        "+2.",
        "nan",
        "inf",
        "1e999",
        "",
        " 1",
        "1d",
        "0x1",
        "word",
    ]
    records = [
        make_record(str(i + 66), value) for i, value in enumerate(edge_case_values)
    ]
    return [
        "\n".join(
            [
                *make_headers(MEAN_COLUMNS),
                "track_id" + "," * 16,
                *records,
                make_record("5"),
                make_record("x"),
                "",
                "7,1,2",
                "8",
            ]
        ),
        "\n".join(
            [
                *make_headers([MEAN_COLUMNS[3], "zcr__max__01", *MEAN_COLUMNS[::-1]]),
                make_record("5", "2.5"),
                make_record("5", "3.5"),
            ]
        ),
        "\n".join([*make_headers(MEAN_COLUMNS)[:2], "number,01", make_record("9")]),
        "\n".join(make_headers(MEAN_COLUMNS)[:2]),
    ]


def _make_file_line_rows(texts: list[str]) -> list[tuple]:
    return [
        (file_id, *line)
        for file_id, text in enumerate(texts)
        for line in enumerate(text.split("\n"))
    ][::-1]


def write_edge_case_tables(output_dir: Path, keep_rows: bool = True) -> str:
    """Write all tables to ``output_dir``. If ``keep_rows`` is false, write empty tables."""
    tables = {
        "friend_lists": FRIEND_LISTS,
        "adjacency_lines": _make_delivery_rows(ADJACENCY_TEXT),
        "conditions": _make_condition_rows(),
        "condition_lines": _make_delivery_rows(CONDITION_TEXT),
        "track_features": _make_feature_rows(),
        "tracks": _make_track_rows(),
        "genres": GENRES,
        "cluster_members": _make_member_rows(),
        "feature_lines": [
            *_make_file_line_rows(_make_feature_files()),
            (9, 1, "statistics,mean"),
            (9, 5, "3,1.0"),
            (10, 7, "3,1.0"),
        ],
        "track_lines": _make_file_line_rows(TRACK_FILES),
    }
    schemas = SCHEMAS | {
        "track_features": build_wide_schema(["mfcc__max__01", *MEAN_COLUMNS])
    }
    for name, rows in tables.items():
        write_parquet(
            output_dir / f"{name}.parquet", schemas[name], rows if keep_rows else []
        )
    return str(output_dir)
