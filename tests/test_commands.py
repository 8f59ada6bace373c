"""End-to-end tests of the jobs through the CLI. All people, diagnoses and tracks are synthetic."""

import numpy as np
import pytest

from shoal.cli import main
from shoal.plans import catalog_sql, clustering
from shoal.sources.conditions import HEADER_LINE
from shoal.sources.tables import SCHEMAS
from tests import brute_force
from tests.awkward_tables import write_edge_case_tables
from tests.support import (
    assert_matches_sql,
    read_part_files,
    get_aligned_labels,
    run_sql,
    to_sorted_tuples,
    write_parquet,
)


@pytest.fixture
def shoal(spark, tmp_path):
    """Return a CLI runner that expands ``@name`` to a path under ``tmp_path``."""
    return lambda command: main(command.replace("@", f"{tmp_path}/").split())


@pytest.fixture
def music_files(tmp_path):
    """Write CSVs for 90 tracks in three well-separated clusters, each with its own genre, plus one distant outlier."""
    centres = np.array([[0, 0], [40, 0], [20, 35]] * 30 + [[-25, 0]])
    vectors = centres + np.random.default_rng(0).normal(size=centres.shape)
    features = [f"{n},{x},9,{y}" for n, (x, y) in enumerate(vectors)]
    tracks = [f'{n},small,"Two\nlines","[{n % 3 + 1}, 9]"' for n in range(91)]
    files = {
        "features.csv": [
            "feature,a,a,b",
            "statistics,mean,max,mean",
            "number,01,01,01",
            "track_id,,,",
            *features,
        ],
        "tracks.csv": [
            ",set,track,track",
            ",subset,title,genres",
            "track_id,,,",
            *tracks,
        ],
        "genres.csv": [
            "parent,title,genre_id",
            "0,Rock,1",
            '0,"Jazz, Free",2',
            "0,Folk,3",
        ],
    }
    for name, lines in files.items():
        (tmp_path / name).write_text("\n".join(lines))


def test_recommend_writes_one_line_per_user_with_candidates(shoal, tmp_path, caplog):
    (tmp_path / "friends.txt").write_text(
        "1\t9,10,100\n9\t1\n10\t1\n100\t1\n7\t\nno tab\n8\t1\t2\n"
    )
    shoal("recommend @friends.txt @out")
    assert sorted(read_part_files(tmp_path / "out").splitlines()) == [
        "10\t9,100",
        "100\t9,10",
        "9\t100,10",
    ]
    assert "Rejected 2 malformed lines" in caplog.text and "for 3 users" in caplog.text


@pytest.mark.parametrize(
    ("paths", "complaint"),
    [("@missing @out", "does not exist"), ("@in @in", "already exists")],
)
def test_job_fails_fast_on_invalid_path(shoal, tmp_path, capsys, paths, complaint):
    (tmp_path / "in").write_text("1\t2\n")
    with pytest.raises(SystemExit, match="2"):
        shoal(f"recommend {paths}")
    assert complaint in capsys.readouterr().err
    assert [path.name for path in tmp_path.iterdir()] == ["in"]


def test_mine_writes_both_reports_with_one_section_per_itemset_size(
    shoal, tmp_path, caplog
):
    records = [
        f",,{patient},e,{code},Made up"
        for patient, code in zip("aaabbccd", [9, 10, 10, 9, 10, 10, 3, 3])
    ]
    (tmp_path / "conditions.csv").write_text(
        "\n".join([HEADER_LINE, *records, HEADER_LINE, ",,e,e,n/a,Bad code"])
    )
    shoal("mine @conditions.csv @itemsets @rules -t 2 -s 2")
    assert read_part_files(tmp_path / "itemsets") == (
        "Top 2 frequent items K=1:\n10\t3\n3\t2\n\nTop 2 frequent items K=2:\n(9, 10)\t2\n\nTop 2 frequent items K=3:\n"
    )
    assert read_part_files(tmp_path / "rules") == (
        "Association rules for K=2:\n"
        f"(10,)->9\t1.0\t{8 / 3}\t{2 / 3}\t{2 / 3 - 0.25}\n"
        "\nAssociation rules for K=3:\n"
    )
    assert (
        "Rejected 1 malformed lines" in caplog.text
        and "Found 3 frequent sets of size 1" in caplog.text
    )


def test_sweep_reports_each_k_and_warns_on_singleton_clusters(
    spark, shoal, music_files, tmp_path, caplog
):
    shoal(
        "sweep @features.csv @tracks.csv --min-clusters 3 --max-clusters 4 --output @metrics"
    )
    sizes = to_sorted_tuples(
        spark.read.parquet(str(tmp_path / "metrics")).select("k", "n_points")
    )
    assert sizes == [(3, 30), (3, 30), (3, 31), (4, 1), (4, 30), (4, 30), (4, 30)]
    assert (
        "k=3: cost" in caplog.text
        and "At k=4 these clusters hold only one point" in caplog.text
    )


@pytest.mark.parametrize(
    "option", ["--state @state", "--by-variance", "--round-size 45"]
)
def test_cluster_writes_one_line_of_members_per_cluster(
    shoal, music_files, tmp_path, caplog, option
):
    shoal(f"cluster @features.csv @members -k 3 {option}")
    expected = [",".join(map(str, range(first_id, 91, 3))) for first_id in range(3)]
    assert sorted(read_part_files(tmp_path / "members").splitlines()) == expected
    assert "Round 0" in caplog.text


@pytest.mark.parametrize(("option", "n_jazz"), [("", 3), ("--distinct-members", 2)])
def test_describe_logs_clusters_in_order(
    shoal, music_files, tmp_path, caplog, option, n_jazz
):
    (tmp_path / "members.txt").write_text("0,1,1,4\n999\n2")
    shoal(f"describe @members.txt @tracks.csv @genres.csv {option}")
    assert caplog.messages == [
        f"Cluster 0: None ({n_jazz + 1}), Jazz, Free ({n_jazz}), Rock (1)",
        "Cluster 2: Folk (1), None (1)",
    ]


def test_study_recovers_true_k_and_describes_clusters(shoal, music_files, caplog):
    shoal(
        "study @features.csv @tracks.csv @genres.csv @members --min-clusters 2 --max-clusters 8"
    )
    assert "The elbow is at k=3" in caplog.text
    assert all(
        genre in caplog.text for genre in ("Rock (31)", "Jazz, Free (30)", "Folk (30)")
    )


def test_plan_command_writes_result_of_named_plan(spark, shoal, awkward_dir, tmp_path):
    shoal(f"plan cluster_genre_counts {awkward_dir} @out")
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "out")),
        catalog_sql.CLUSTER_GENRE_COUNTS,
        awkward_dir,
    )


def test_streaming_plan_resumes_from_output_directory(spark, shoal, tmp_path):
    for day, patients in enumerate(["ab", "bc"]):
        rows = [(None, None, patient, None, 7, None) for patient in patients]
        write_parquet(
            tmp_path / "tables" / "conditions.parquet" / f"{day}.parquet",
            SCHEMAS["conditions"],
            rows,
        )
        shoal(f"plan stream_condition_frequencies @tables @day{day} --output @state")
    assert to_sorted_tuples(spark.read.parquet(str(tmp_path / "day1"))) == [(7, 3, 4)]
    assert len(list((tmp_path / "state" / "frequencies").glob("*-snapshot-*"))) == 2


def test_help_lists_plan_descriptions(capsys):
    with pytest.raises(SystemExit, match="0"):
        main(["plan", "--help"])
    assert "Every pair of conditions" in capsys.readouterr().out


def test_each_track_is_enriched_with_its_cluster_top_genres(spark, tmp_path):
    data_dir = write_edge_case_tables(tmp_path)
    enriched_tracks = clustering.cluster_and_describe_job(spark, data_dir)
    assert set(
        get_aligned_labels(enriched_tracks, brute_force.read_points(data_dir))
    ) == set(range(11))
    rows = to_sorted_tuples(enriched_tracks)
    write_parquet(
        tmp_path / "cluster_members.parquet", "track_id bigint, cluster_id int", rows
    )
    ranked_genres = to_sorted_tuples(run_sql(catalog_sql.RANKED_GENRES, data_dir))
    for _, cluster_id, top_genres in rows:
        assert top_genres == [
            (title, count)
            for key, _, title, count in ranked_genres
            if key == cluster_id
        ]


def test_study_returns_one_summary_row_per_cluster(spark, awkward_dir):
    clusters = clustering.choose_k_and_cluster_job(spark, awkward_dir).toPandas()
    [k] = set(clusters.k)
    assert 8 <= k <= 16 and sorted(clusters.cluster_id) == list(range(k))
    assert clusters.n_points.sum() == len(brute_force.read_points(awkward_dir))
    assert clusters.top_genres.map(len).between(0, 10).all()
