"""Tests that byte-range CSV reads match Python's csv module. All input files are synthetic."""

import csv
import io
import random
import tracemalloc
from collections import Counter

import pyarrow as pa
import pytest

from reviewrank.sources import csv_ranges
from reviewrank.sources.csv import scan_csv
from tests.support import as_rows, assert_same_rows
from tests.test_csv import EDGE_CASE_TEXTS

SCHEMA = "n bigint, b string, a string"

EDGE_CASE_CSV = (
    '\ufeff\r\n"a",unused,B\r\n"one ""two""\r\n\na,unused,B\n1,2,3\n",,""\r\n\n'
    'é😀語 ,"""",NA\n5" nail,x,say "hi\n"closed"open",\\,"\r"\n'
    '\ufeffmark,,\n,,\n"""\n""",",\n",last'
)


@pytest.fixture
def cut_files(spark, monkeypatch):
    """Yield a function that sets range and chunk sizes and returns a live list of scanned ranges."""
    scanned_ranges = []
    original_place_ranges = csv_ranges._place_ranges

    def spy_place_ranges(chunks):
        scanned_ranges.extend(
            as_rows(chunks.selectExpr("first_byte", "input_file_name()").distinct())
        )
        return original_place_ranges(chunks)

    def set_split_sizes(range_bytes: int, chunk_bytes: int) -> list[tuple]:
        spark.conf.set("spark.sql.files.maxPartitionBytes", range_bytes)
        spark.conf.set("spark.sql.files.maxPartitionNum", 6)
        monkeypatch.setattr(csv_ranges, "PIECE_BYTES", chunk_bytes)
        return scanned_ranges

    def stage_and_reset_partition_size(chunks):
        staged = original_stage(chunks)
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        return staged

    original_stage = csv_ranges.stage
    monkeypatch.setattr(csv_ranges, "stage", stage_and_reset_partition_size)
    monkeypatch.setattr(csv_ranges, "_place_ranges", spy_place_ranges)
    yield set_split_sizes
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    spark.conf.unset("spark.sql.files.maxPartitionNum")


def parse_with_python(*contents: str) -> list[tuple]:
    csv.field_size_limit(10**7)
    readers = (
        csv.reader(io.StringIO(text.removeprefix("\ufeff"), newline=""))
        for text in contents
    )
    records = [
        record for reader in readers for record in list(filter(None, reader))[1:]
    ]
    return [(n, b or None, a or None) for n, (a, _, b) in enumerate(records)]


def random_csv(seed: int, n_records: int, texts: list[str]) -> str:
    rng, buffer = random.Random(seed), io.StringIO()
    quoting = (
        rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]) if seed else csv.QUOTE_MINIMAL
    )
    writer = csv.writer(
        buffer, lineterminator=rng.choice(["\n", "\r\n"]), quoting=quoting
    )
    writer.writerow(["a", "", "b"])
    for _ in range(n_records):
        writer.writerow(
            "".join(rng.choices(texts, k=rng.randint(0, 4))) for _ in range(3)
        )
    return buffer.getvalue()


@pytest.mark.parametrize(
    ("range_bytes", "piece_bytes"), [(1, 100), (13, 100), (1000, 1)]
)
def test_reads_file_split_at_any_byte(
    spark, tmp_path, cut_files, range_bytes, piece_bytes
):
    (tmp_path / "one.csv").write_bytes(EDGE_CASE_CSV.encode())
    cut_files(range_bytes, piece_bytes)
    assert_same_rows(
        scan_csv(spark, f"{tmp_path}/one.csv", SCHEMA, "n"),
        parse_with_python(EDGE_CASE_CSV),
    )


def test_parallel_read_handles_field_spanning_multiple_ranges(
    spark, tmp_path, cut_files
):
    long_record = '"' + "1,2,3\n" * 9000 + '",,end\n'
    content = random_csv(1, 3000, EDGE_CASE_TEXTS[:-1]) + long_record + "x,y,z"
    (tmp_path / "one.csv").write_bytes(content.encode())
    scanned_ranges = cut_files(5003, 700)
    assert_same_rows(
        scan_csv(spark, f"{tmp_path}/one.csv", SCHEMA, "n"), parse_with_python(content)
    )
    assert (
        len(scanned_ranges) > 25
        and len({task_output for _, task_output in scanned_ranges}) >= 5
    )


def test_row_numbers_follow_filename_order_with_unquoted_and_empty_files(
    spark, tmp_path, cut_files
):
    contents = [random_csv(2, 200, EDGE_CASE_TEXTS[:-1]), random_csv(0, 300, ["plain"])]
    contents += ["a,,b", "", random_csv(3, 50, EDGE_CASE_TEXTS[:-1])]
    for i, content in enumerate(contents):
        (tmp_path / f"{i}.csv").write_bytes(content.encode())
    cut_files(997, 300)
    assert_same_rows(
        scan_csv(spark, str(tmp_path), SCHEMA, "n"), parse_with_python(*contents)
    )


def test_only_large_files_are_read_in_ranges_by_default(
    spark, tmp_path, cut_files, set_limits
):
    content = random_csv(4, 100, ["plain", 'a "b"', "two\nlines", "x,y"])
    (tmp_path / "one.csv").write_bytes(content.encode())
    scanned_ranges = cut_files(500, 300)
    expected = Counter(row[1:] for row in parse_with_python(content))
    for limit, expect_ranges in ((len(content), False), (len(content) - 1, True)):
        set_limits(csvFileBytes=limit)
        assert (
            Counter(as_rows(scan_csv(spark, str(tmp_path), "b string, a string")))
            == expected
        )
        assert bool(scanned_ranges) == expect_ranges


@pytest.mark.parametrize(
    ("second", "message"),
    [
        ('a,,b\n1,2,"cut\noff', "ends inside a quoted field"),
        ("b,,a\n1,2,3\n", "does not have the header"),
        ("a,,b\n1,2\n", "Expected 3 columns"),
    ],
)
def test_malformed_file_raises_error(spark, tmp_path, second, message):
    (tmp_path / "1.csv").write_text("a,,b\n" + "1,2,3\n" * 20)
    (tmp_path / "2.csv").write_text(second)
    with pytest.raises(Exception, match=message):
        scan_csv(spark, str(tmp_path), SCHEMA, "n").collect()


def test_parsing_copies_one_chunk_at_a_time():
    chunk = {
        "file": "f",
        "in_others": 0,
        "first": 1,
        "n": 100,
        "text": (b"x" * 999 + b"\n") * 100,
    }
    batch = pa.RecordBatch.from_pylist([chunk] * 200)
    tracemalloc.start()
    try:
        n_records = sum(map(len, csv_ranges._parse_chunks([batch], ["a"], [0])))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert n_records == 200 * 100
    assert peak_bytes < batch.nbytes / 10
