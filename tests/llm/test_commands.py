"""End-to-end tests for the corpus CLI commands. All texts and email addresses are synthetic."""

import pandas as pd
import pytest

from shoal.llm.cli import main
from shoal.llm.warc import read_warc
from tests.llm.corpus import DOCUMENTS_SCHEMA, random_text
from tests.support import write_parquet

FRONT = random_text(100, 0, "abcdefghijklm")
BACK = random_text(100, 1, "nopqrstuvwxyz")
ROWS = [
    (1, FRONT, "front", "books"),
    (2, FRONT, "front", "books"),
    (3, BACK, "back", "web"),
    (4, f"{BACK} nobody@example.org", "back", "web"),
]


@pytest.fixture
def run(spark, tmp_path):
    write_parquet(tmp_path / "docs.parquet", DOCUMENTS_SCHEMA, ROWS)

    def run_command(command: str, *options: str) -> pd.DataFrame:
        main([command, str(tmp_path / "docs.parquet"), str(tmp_path / "out"), *options])
        return pd.read_parquet(tmp_path / "out")

    return run_command


@pytest.mark.parametrize(
    ("arguments", "ids"),
    [
        ("languages --keep back", [3, 4]),
        ("exact", [2, 3, 4]),
        ("near --shingle-words 3", [1, 3]),
        ("mix books=1 --budget 9 --max-epochs 2", [1, 1, 2, 2]),
    ],
)
def test_filter_writes_selected_rows_unchanged(run, arguments, ids):
    assert sorted(run(*arguments.split()).itertuples(index=False)) == [
        ROWS[doc_id - 1] for doc_id in ids
    ]


def test_removes_duplicate_passages(run):
    assert run("passages").set_index("doc_id").text[[1, 2]].tolist() == [FRONT, ""]


def test_redacts_email_addresses(run):
    assert run("redact").set_index("doc_id").text[[3, 4]].tolist() == [
        BACK,
        f"{BACK} [EMAIL]",
    ]


def test_pack_respects_capacity_and_output_is_not_overwritten(run):
    assert run("pack", "--end-id", "1", "--capacity", "64").n_tokens.max() == 64
    with pytest.raises(SystemExit, match="2"):
        run("exact")


def test_derive_converts_warc_to_wet_records(spark, tmp_path):
    http_response = "HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n<p>Hello</p>"
    warc_header = f"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:x:1>\r\nContent-Length: {len(http_response)}"
    (tmp_path / "crawl.warc").write_bytes(
        f"{warc_header}\r\n\r\n{http_response}\r\n\r\n".encode()
    )
    main(["derive", str(tmp_path / "crawl.warc"), str(tmp_path / "out")])
    [[record]] = read_warc(spark, str(tmp_path / "out/wet")).collect()
    assert b"WARC-Refers-To: <urn:x:1>" in record and record.endswith(b"Hello")
