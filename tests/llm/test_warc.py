"""Tests for WARC round trips and recovery from corrupt archives. All records are synthetic."""

import gzip
import json
from collections import Counter
from pathlib import Path
from random import Random

import pytest

from instep.llm import warc_files
from instep.llm.queries import CAPTURE_TIME
from instep.llm.warc_files import normalise_archives, read_index, with_payloads
from instep.llm.warc_pages import read_pages, write_pages
from tests.helpers import collect_row_counts
from tests.llm.corpus import table, with_conflicting_columns

PAGE_SCHEMA = "page_id bigint, url string, html string"
FAKE_RECORD_HEADER = "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n"
BLOCKS = [
    b"",
    FAKE_RECORD_HEADER.encode(),
    Random(0).randbytes(5_000_000),
    b"\x1f\x8b last",
]


def record(record_id, block):
    header = f"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID:\r\n <urn:test:{record_id}>\r\n"
    return (
        f"{header}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"
    )


RECORDS = [record(*indexed_block) for indexed_block in enumerate(BLOCKS)]


def run_normalisation(spark, base_dir, **archives):
    (base_dir / "in put").mkdir()
    for name, content in archives.items():
        (base_dir / "in put" / f"{name}.warc.gz").write_bytes(content)
    reports = normalise_archives(
        spark, str(base_dir / "in put"), str(base_dir / "out")
    ).collect()
    return {Path(report.source).name.partition(".")[0]: report for report in reports}


def round_trip(spark, pages, base_dir):
    write_pages(pages, str(base_dir / "written"), CAPTURE_TIME)
    reports = normalise_archives(
        spark, str(base_dir / "written"), str(base_dir / "seekable")
    )
    assert reports.dropna(subset="error").isEmpty()
    return read_pages(spark, str(base_dir / "seekable"))


def test_each_record_is_written_as_indexed_gzip_member(spark, tmp_path):
    reports = run_normalisation(
        spark, tmp_path, whole=gzip.compress(b"".join(RECORDS), 1)
    )
    assert (reports["whole"].records, reports["whole"].error) == (4, None)
    (archive,), (index,) = (
        (tmp_path / "out").glob(pattern) for pattern in ("*.gz", "*.idx")
    )
    content = archive.read_bytes()
    entries = list(map(json.loads, index.read_text().splitlines()))
    members = [content[entry["offset"] :][: entry["length"]] for entry in entries]
    assert b"".join(members) == content
    assert list(map(gzip.decompress, members)) == RECORDS

    fetched = with_payloads(read_index(spark, str(tmp_path / "out")))
    expected = {
        (f"<urn:test:{record_id}>", block): 1 for record_id, block in enumerate(BLOCKS)
    }
    assert collect_row_counts(fetched, "record_id", "payload") == expected
    with pytest.raises(FileExistsError):
        normalise_archives(spark, str(tmp_path / "in put"), str(tmp_path / "out"))


def test_recovers_complete_records_from_corrupt_archives(spark, tmp_path):
    # All archives except the first are deliberately corrupted.
    reports = run_normalisation(
        spark,
        tmp_path,
        several_members=gzip.compress(RECORDS[0] + RECORDS[1])
        + gzip.compress(RECORDS[3]),
        cut_stream=gzip.compress(b"".join(RECORDS), 1)[:1_000_000],
        cut_block=gzip.compress(RECORDS[0] + RECORDS[1][:-10]),
        no_length=gzip.compress(RECORDS[0] + b"WARC/1.0\r\nContent-Length: -1\r\n\r\n"),
        not_gzip=RECORDS[0],
    )
    assert {
        name: (report.records, bool(report.error)) for name, report in reports.items()
    } == {
        "several_members": (3, False),
        "cut_stream": (2, True),
        "cut_block": (1, True),
        "no_length": (1, True),
        "not_gzip": (0, True),
    }
    assert with_payloads(read_index(spark, str(tmp_path / "out"))).count() == 7


def test_task_retry_produces_one_complete_archive(tmp_path, monkeypatch):
    source = tmp_path / "a.warc.gz"
    output_dir = tmp_path / "out"
    source.write_bytes(gzip.compress(RECORDS[0] + RECORDS[1]))
    output_dir.mkdir()
    original_members = warc_files._members

    def fail_after_first_member(stream, level):
        yield next(original_members(stream, level))
        raise InterruptedError("lost for the test")

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(warc_files, "_members", fail_after_first_member)
        warc_files._normalise_archive(f"file:{source}", f"file:{output_dir}", 6)
    assert not list(output_dir.glob("[!_]*"))
    for _ in range(2):
        warc_files._normalise_archive(f"file:{source}", f"file:{output_dir}", 6)
    archive, _ = sorted(output_dir.glob("[!_]*"))
    assert gzip.decompress(archive.read_bytes()) == RECORDS[0] + RECORDS[1]


def test_round_trip_preserves_pages_and_deduplicates_payloads(
    spark, tmp_path, either_size
):
    large_html = "é" * 50
    small_html = "x" * 99
    url = "http://example.org/"
    rows = [
        *((page_id, url, large_html) for page_id in (None, *range(10, 60))),
        *[(1, url, small_html), (2, url, small_html)] * 2,
        (3, None, None),
        (4, "", ""),
        (-5, f"{url}\r\nWARC-Type: forged", FAKE_RECORD_HEADER * 100_000),
    ]
    pages = round_trip(
        spark, with_conflicting_columns(table(spark, PAGE_SCHEMA, rows)), tmp_path
    )
    assert collect_row_counts(pages) == Counter(
        [
            (10, url, "response", None, large_html.encode()),
            *(
                (page_id, url, "revisit", 10, large_html.encode())
                for page_id in (None, *range(11, 60))
            ),
            *(
                (page_id, url, "response", None, small_html.encode())
                for page_id in (1, 1, 2, 2)
            ),
            *((page_id, "about:blank", "response", None, b"") for page_id in (3, 4)),
            (
                -5,
                f"{url}%0D%0AWARC-Type:%20forged",
                "response",
                None,
                rows[-1][2].encode(),
            ),
        ]
    )
    stored_bytes = b"".join(
        gzip.decompress(p.read_bytes()) for p in (tmp_path / "seekable").glob("*.gz")
    )
    assert stored_bytes.count(large_html.encode()) == 1


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert round_trip(spark, table(spark, PAGE_SCHEMA, []), tmp_path).isEmpty()
