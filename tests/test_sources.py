"""Tests for line parsers and file readers. All records and malformed lines are synthetic."""

import csv
import io
import random
from collections import Counter
from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from shoal.functions.numbers import if_finite
from shoal.functions.text import parse_decimal, integer_list, iso_date
from shoal.jobs.ingest import (
    ingest_conditions,
    ingest_features,
    ingest_members,
    ingest_tracks,
)
from shoal.operators import genres
from shoal.plans import catalog, catalog_sql
from shoal.sources import csv_records, tracks
from shoal.sources.conditions import HEADER_LINE
from shoal.sources.features import read_features
from shoal.sources.members import read_members
from shoal.sources.tables import FILE_LINES_SCHEMA, SCHEMAS
from shoal.storage import member_file
from tests.support import (
    assert_matches_sql,
    make_delivery_df,
    read_part_files,
    table,
    to_sorted_tuples,
)

FEATURE_CSV = """feature,chroma,chroma,mfcc
statistics,mean,std,mean
number,01,01,01
track_id,,,
2,1.5,2.5,-3
5,0.5,oops,4
6,nan,1,1
x,1,1,1
"""


@pytest.fixture
def tiny_splits(set_conf):
    """Shrink input splits so that even a small file is read by many tasks."""
    set_conf("spark.sql.files.maxPartitionBytes", 37)
    set_conf("spark.sql.files.openCostInBytes", 0)


def get_output_paths(output_dir) -> tuple[str, str]:
    return str(output_dir / "table"), str(output_dir / "quarantine")


def make_file_lines_df(spark, text: str):
    return table(
        spark,
        FILE_LINES_SCHEMA,
        [(1, *line) for line in enumerate(text.removesuffix("\n").split("\n"))],
    )


def random_track_file(n_records: int, line_end: str = "\n") -> tuple[str, list[tuple]]:
    """Return `csv.writer` output and its source records, whose fields contain many commas, quotes and newlines."""
    rng, buffer = random.Random(0), io.StringIO()
    records = [
        (n, *("".join(rng.choices('a1é,"\n', k=n % 9)) or None for _ in range(2)))
        for n in range(n_records)
    ]
    headers = [
        ("", "track", "track"),
        ("", "title", "information"),
        ("track_id", "", ""),
    ]
    csv.writer(buffer, lineterminator=line_end).writerows(headers + records)
    return buffer.getvalue(), records


@pytest.mark.parametrize(
    ("parse", "cases"),
    [
        (
            lambda text: if_finite(parse_decimal(text)),
            {
                "1e3": 1000.0,
                "-.5": -0.5,
                "1e999": None,
                "NaN": None,
                "1d": None,
                " 1": None,
                "1\n": None,
            },
        ),
        (
            iso_date,
            {
                "2024-02-29": date(2024, 2, 29),
                "2025-02-29": None,
                "2025-1-5": None,
                "2025-01-05T": None,
            },
        ),
        (
            integer_list,
            {
                " [ 1 ,\f-2 ] ": [1, -2],
                "[]": [],
                "[1,]": None,
                "[01]": None,
                "[1.0]": None,
                f"[1, {2**63}]": None,
            },
        ),
    ],
    ids=["decimal", "date", "list"],
)
def test_fields_are_parsed_strictly(spark, parse, cases):
    input_df = table(spark, "text string", [(text,) for text in cases])
    assert (
        dict(to_sorted_tuples(input_df.select("text", parse(F.col("text"))))) == cases
    )


def test_long_list_is_parsed_without_truncation(spark):
    input_df = table(spark, "text string", [(str(list(range(200_000))),)])
    assert input_df.select(F.size(integer_list(F.col("text")))).first()[0] == 200_000


def test_malformed_condition_lines_are_quarantined_with_raw_text(spark, tmp_path):
    lines_df = make_delivery_df(
        spark, {1: HEADER_LINE, 2: ",,p,,7,a, b", 3: "a,b", 4: ",,,e,7", 5: ",,p,e,n/a"}
    )
    result = ingest_conditions(lines_df.union(lines_df), *get_output_paths(tmp_path))
    assert (result.n_accepted, result.faults) == (
        1,
        {"short": 1, "no_patient": 1, "bad_code": 1},
    )
    assert to_sorted_tuples(result.table.drop("sent_at")) == [
        (2, None, None, "p", None, 7, "a, b")
    ]
    expected = [
        (3, "a,b", "short"),
        (4, ",,,e,7", "no_patient"),
        (5, ",,p,e,n/a", "bad_code"),
    ]
    assert to_sorted_tuples(result.quarantine.drop("sent_at")) == expected


def test_skipped_feature_lines_and_invalid_values_are_quarantined(spark, tmp_path):
    result = ingest_features(
        make_file_lines_df(spark, FEATURE_CSV), *get_output_paths(tmp_path)
    )
    assert result.n_accepted == 6
    expected = [(6, "chroma__mean__01", "bad_value"), (7, None, "no_track_id")]
    assert (
        to_sorted_tuples(result.quarantine.select("line_no", "feature", "status"))
        == expected
    )


def test_feature_headers_are_resolved_per_file(spark, tmp_path, tiny_splits):
    (tmp_path / "a.csv").write_text(FEATURE_CSV)
    (tmp_path / "b.csv").write_bytes(
        b"feature,mfcc,chroma\r\nstatistics,mean,mean\r\nnumber,01,01\r\n9,1e1,7\r\n"
    )
    points_df, feature_names = read_features(spark, str(tmp_path))
    assert feature_names == ["chroma__mean__01", "mfcc__mean__01"]
    assert to_sorted_tuples(points_df) == [
        (2, [1.5, -3.0]),
        (5, [0.5, 4.0]),
        (9, [7.0, 10.0]),
    ]


def test_multiline_records_are_reassembled_across_blocks(
    spark, tmp_path, monkeypatch, no_broadcast
):
    monkeypatch.setattr(tracks, "LINES_PER_BLOCK", 2)
    text, records = random_track_file(200)
    result = ingest_tracks(make_file_lines_df(spark, text), *get_output_paths(tmp_path))
    assert (
        to_sorted_tuples(result.table.select("track_id", "title", "information"))
        == records
    )
    assert not result.faults


def test_multiline_records_are_reassembled_across_file_splits(
    spark, tmp_path, tiny_splits
):
    text, records = random_track_file(40, line_end="\r\n")
    (tmp_path / "tracks.csv").write_bytes(text.encode())
    assert (
        to_sorted_tuples(
            tracks.read_tracks(
                spark, str(tmp_path), ["track__title", "track__information"]
            )
        )
        == records
    )


def test_unclosed_quote_quarantines_rest_of_file(spark, tmp_path):
    result = ingest_tracks(
        make_file_lines_df(spark, ',track\n,title\n1,Fine\nx,No id\n2,"Cut\n3,Lost'),
        *get_output_paths(tmp_path),
    )
    assert to_sorted_tuples(result.table.select("track_id", "title")) == [(1, "Fine")]
    expected = [(3, "no_track_id"), (4, "unclosed_quote"), (5, "unclosed_quote")]
    assert to_sorted_tuples(result.quarantine.select("line_no", "status")) == expected


def test_quote_inside_unquoted_field_is_literal(spark, tmp_path):
    text = ',track\n,title\n1,7" single\n2,Between\n3,12" mix\n4,"Two\nlines"'
    result = ingest_tracks(make_file_lines_df(spark, text), *get_output_paths(tmp_path))
    expected = [(1, '7" single'), (2, "Between"), (3, '12" mix'), (4, "Two\nlines")]
    assert to_sorted_tuples(result.table.select("track_id", "title")) == expected
    assert not result.faults


@pytest.mark.parametrize(
    ("split_bytes", "batch_rows"), [(97, 10_000), (1 << 20, 3), (1 << 20, 10_000)]
)
def test_unescaped_quote_handling_matches_csv_module(
    spark, tmp_path, set_conf, split_bytes, batch_rows
):
    set_conf("spark.sql.files.maxPartitionBytes", split_bytes)
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    fields = [
        '12" mix',
        'a""b',
        '"x"y"',
        '"a,\n7,b"',
        '"\n\n"',
        '"a\r\n""b"",\n"',
        ' "',
        '""',
        "plain",
        '",\n,"',
    ]
    rng = random.Random(1)
    records = [
        ",".join([str(track_id), *rng.choices(fields, k=2)]) for track_id in range(150)
    ]
    text = "\r\n".join([",track,track", ",title,information", *records])
    (tmp_path / "tracks.csv").write_bytes(text.encode())

    rows = list(csv.reader(io.StringIO(text, newline="")))[2:]
    expected = [
        (int(track_id), title or None, information or None)
        for track_id, title, information in rows
    ]
    assert (
        to_sorted_tuples(
            tracks.read_tracks(
                spark, str(tmp_path), ["track__title", "track__information"]
            )
        )
        == expected
    )


def test_read_tracks_raises_on_unclosed_quote(spark, tmp_path, tiny_splits):
    (tmp_path / "cut.csv").write_text(
        ',track\n,title\n1,"A title on\ntwo lines"\n2,Fine\n3,"Cut\n4,Lost\n'
    )
    with pytest.raises(ValueError, match=r"line 6 of \S+cut.csv never closes"):
        tracks.read_tracks(spark, str(tmp_path), ["track__title"])


def test_read_tracks_raises_on_oversized_record(
    spark, tmp_path, tiny_splits, monkeypatch
):
    monkeypatch.setattr(csv_records, "MAX_RECORD_BYTES", 50)
    (tmp_path / "huge.csv").write_text(
        ',track\n,title\n1,"' + "many lines\n" * 20 + '"\n'
    )
    with pytest.raises(PySparkException, match=r"line 3 of \S+huge.csv is too large"):
        tracks.read_tracks(spark, str(tmp_path), ["track__title"])


def test_join_fallback_for_large_genre_table_matches_sql(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(genres, "MAX_INLINE_GENRES", 2)
    assert_matches_sql(
        catalog.track_genre_lists(spark, awkward_dir),
        catalog_sql.TRACK_GENRE_LISTS,
        awkward_dir,
    )


@pytest.mark.parametrize(("line_end", "last"), [("\n", ""), ("\r\n", "\r\n")])
def test_member_line_numbers_are_preserved_across_file_splits(
    spark, tmp_path, tiny_splits, line_end, last
):
    clusters = [list(range(1000, 1040)), [7], [], [7, 7], list(range(50))]
    (tmp_path / "members.txt").write_bytes(
        (
            line_end.join(",".join(map(str, track_ids)) for track_ids in clusters)
            + last
        ).encode()
    )
    expected = [
        (line_no, track_id)
        for line_no, track_ids in enumerate(clusters)
        for track_id in track_ids
    ]
    assert (
        to_sorted_tuples(read_members(spark, str(tmp_path / "members.txt"))) == expected
    )


def test_read_members_raises_on_corrupt_file(spark, tmp_path):
    (tmp_path / "members.txt").write_text("1,2\n3,four\n")
    with pytest.raises(
        PySparkException, match="Line 1 of the member file lists 'four'"
    ):
        read_members(spark, str(tmp_path)).collect()


def make_cluster_members_df(spark, clusters: dict[int, list[int]]):
    return table(
        spark,
        SCHEMAS["cluster_members"],
        [
            (cluster_id, track_id)
            for cluster_id in clusters
            for track_id in clusters[cluster_id]
        ][::-1],
    )


@pytest.mark.parametrize("is_coalesced", [True, False], ids=["one task", "many tasks"])
def test_member_file_round_trips_as_flat_directory_regardless_of_partitioning(
    spark, tmp_path, set_conf, is_coalesced
):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", is_coalesced)
    clusters = {
        -3: [5],
        0: [6],
        4: [-9, 2, 2, 10, 2**40],
        7: [3, 3],
        20: list(range(0, 900_000, 3000)),
    }
    clusters |= {21: [1] + [8] * 250_000, 22: [4]}
    member_file.MemberFile(make_cluster_members_df(spark, clusters)).write(
        str(tmp_path / "members")
    )

    assert all(path.is_file() for path in (tmp_path / "members").iterdir())
    assert read_part_files(tmp_path / "members") == "".join(
        ",".join(map(str, track_ids)) + "\n" for track_ids in clusters.values()
    )
    reloaded_df = ingest_members(
        spark, str(tmp_path / "members"), str(tmp_path / "table")
    )
    assert to_sorted_tuples(reloaded_df) == [
        (line_no, *pair)
        for line_no, track_ids in enumerate(clusters.values())
        for pair in Counter(track_ids).items()
    ]


def test_failed_member_file_write_leaves_no_partial_output(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(member_file, "create_file", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        member_file.MemberFile(
            make_cluster_members_df(spark, {0: [1, 2], 1: [3, 4]})
        ).write(str(tmp_path / "members"))
    assert not list(tmp_path.iterdir())
