"""Tests for CSV ingestion and export. All input files, including malformed ones, are synthetic."""

import csv
import io
import random
import re
from pathlib import Path

import pytest

from reviewrank.operators.deliveries import (
    REQUIRED_COLUMNS,
    parse_csv_files,
    parse_csv_chunks,
)
from reviewrank.plans import evaluation, ingest
from reviewrank.schemas import TABLE_SCHEMAS
from reviewrank.sources.csv import read_export, write_csv
from reviewrank.sources.store import Store
from tests.support import (
    add_file,
    as_rows,
    assert_same_rows,
    make_df,
    read_rows,
    sample_data_dir,
)

HEADER = "offering_id,ratings,title,text"

EDGE_CASE_TEXTS = [
    *(
        "NA",
        "null",
        "a,b",
        '"',
        '""',
        '"quoted" start',
        "a\nb",
        "a\r\nb",
        "a\rb",
        "\n",
        "\r\n",
    ),
    *(
        "tab\t",
        " padded ",
        " ",
        "\\",
        'slash\\"quote',
        "ends\\",
        "#hash",
        "宿🙂",
        "\ufeffmark",
    ),
    *("nul\0inside", "\\N", "long " * 400_000),
]


def is_bigint(text: str) -> bool:
    return bool(re.fullmatch("-?[0-9]+", text)) and -(2**63) <= int(text) < 2**63


def parse_with_python(file_id: int, content: str) -> list[tuple]:
    records = [
        record for record in csv.reader(io.StringIO(content, newline="")) if record
    ]
    rows = []
    for record_no, record in enumerate(records[1:], start=1):
        fields = dict(reversed(list(zip(records[0], record))))
        offering_id, *rest = (fields.get(name) or None for name in REQUIRED_COLUMNS)
        accepted = (
            set(REQUIRED_COLUMNS) <= set(records[0])
            and len(record) == len(records[0])
            and not (record_no == len(records) - 1 and content.count('"') % 2)
            and (offering_id is None or is_bigint(offering_id))
        )
        values = (offering_id and int(offering_id), *rest) if accepted else [None] * 4
        rows.append((file_id, record_no, accepted, *values))
    return rows


def test_file_ingestion_matches_python_csv_module(spark, tmp_path):
    rng = random.Random(1)
    offering_ids = [
        "7",
        "-007",
        "",
        "7.0",
        " 7",
        "+7",
        "٧",
        "7\n",
        str(2**63),
        str(-(2**63)),
    ]
    texts = ["", *EDGE_CASE_TEXTS[:-1]]

    def generate_csv() -> str:
        header = rng.sample(
            [*REQUIRED_COLUMNS, "text", "votes"], rng.choice([4, 6, 6, 6])
        )
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        line_end = rng.choice(["\n", "\r\n", "\n\n"])
        writer = csv.writer(buffer, lineterminator=line_end, quoting=quoting)
        writer.writerow(header)
        for _ in range(rng.randint(0, 8)):
            fields = [
                rng.choice(offering_ids if name == "offering_id" else texts)
                for name in header
            ]
            writer.writerow(
                rng.choice([fields, fields, fields, fields[:-1], [*fields, ""]])
            )
        return (
            rng.choice(["", "\r\n"])
            + buffer.getvalue()
            + rng.choice(["", "", '1,"cut\noff'])
        )

    files = read_rows(sample_data_dir("sf0.01"), "review_files")
    files += [(-i, generate_csv()) for i in range(1, 300)]
    files += [(-300, ""), (-301, HEADER), (-302, f'{HEADER}\n1,,,"{"a" * 100_000}"')]
    add_file(tmp_path, "review_files", files)
    expected = [row for file in files for row in parse_with_python(*file)]
    assert_same_rows(ingest.ingest_review_files(spark, str(tmp_path)), expected)


def test_rejected_records_include_reason(spark):
    files = [
        (1, f'{HEADER}\n1,r,t,x\n1,r,t\nx,r,t,x\n1,r,t,"x\n2,r,t,x'),
        (2, "offering_id\n1"),
    ]
    records = parse_csv_files(make_df(spark, files, TABLE_SCHEMAS["review_files"]))
    assert_same_rows(
        records.select("record", "reason"),
        [
            ("1,r,t,x", None),
            ("1,r,t", "wrong_field_count"),
            ("x,r,t,x", "bad_offering_id"),
            ('1,r,t,"x\n2,r,t,x', "unclosed_quote"),
            ("1", "missing_column"),
        ],
    )


def test_incremental_ingestion_loads_only_new_files(spark, tmp_path):
    data_dir = str(tmp_path / "in")
    output_dir = str(tmp_path / "out")
    add_file(data_dir, "review_files", [(1, f"{HEADER}\n1,r,t,x\nbroken")])
    ingest.ingest_review_files(spark, data_dir, output_dir)
    add_file(data_dir, "review_files", [(2, f"{HEADER}\n1,r,t,x")])
    for _ in range(2):
        loaded = ingest.ingest_review_files(spark, data_dir, output_dir)
        statuses = loaded.select("file_id", "record_no", "accepted")
        assert_same_rows(statuses, [(1, 1, True), (1, 2, False), (2, 1, True)])
    quarantine = Store(spark, f"{output_dir}/deliveries").read("quarantine")
    assert_same_rows(quarantine, [(1, 2, "wrong_field_count", "broken")])


def test_export_round_trips_edge_case_text(spark, tmp_path):
    rng = random.Random(1)
    mixed_texts = ["".join(rng.choices(EDGE_CASE_TEXTS[:-1], k=3)) for _ in range(2000)]
    rows = [
        (i, text, text) for i, text in enumerate([*EDGE_CASE_TEXTS, *mixed_texts, None])
    ]
    schema = "id bigint, title string, text string"
    export_dir = write_csv(make_df(spark, [*rows, (-1, "", "")], schema), str(tmp_path))
    assert_same_rows(
        read_export(spark, str(tmp_path), schema), [*rows, (-1, None, None)]
    )

    csv.field_size_limit(10**7)
    parsed_by_python = {}
    for file in Path(export_dir).glob("*.csv"):
        with file.open(newline="", encoding="utf-8") as lines:
            parsed_by_python |= {
                int(row["id"]): row["text"] for row in csv.DictReader(lines)
            }
    assert parsed_by_python == {-1: ""} | {i: text or "" for i, _, text in rows}


def test_export_overwrites_previous_export_and_preserves_other_files(spark, tmp_path):
    write_csv(spark.range(3), str(tmp_path))
    (tmp_path / "notes.txt").write_text("mine")
    write_csv(spark.range(1), str(tmp_path))
    assert_same_rows(read_export(spark, str(tmp_path), "id bigint"), [(0,)])
    assert (
        spark.read.csv(str(tmp_path), header=True, recursiveFileLookup=True).count()
        == 1
    )
    assert (tmp_path / "notes.txt").read_text() == "mine"


def numbered_records(text: str) -> list[tuple]:
    csv.field_size_limit(10**7)
    records = csv.DictReader(io.StringIO(text.lstrip("\n"), newline=""))
    rows = ([record[name] or None for name in REQUIRED_COLUMNS] for record in records)
    return [
        (i, offering_id and int(offering_id), *rest)
        for i, (offering_id, *rest) in enumerate(rows)
    ]


def test_chunked_import_matches_full_file_and_is_idempotent(spark, tmp_path):
    data_dir = sample_data_dir("sf0.01")
    content = "".join(text for _, text in sorted(read_rows(data_dir, "review_dump")))
    for _ in range(2):
        loaded = ingest.import_reviews_csv(spark, data_dir, str(tmp_path))
        assert_same_rows(loaded, numbered_records(content))


@pytest.mark.parametrize("length", [1, 2, 7])
def test_parses_chunks_split_at_any_character(spark, length):
    content = (
        '\n"text",x,title,ratings,offering_id\r\n"a ""b""\r\n\n1,2,3,4,5\n",,"",\\,-7\n\r\n\n'
        'é😀 ,"""",NA,"{,}",\r\n,,,,\nlast,,null,"\r",""'
    )
    substrings = [
        content[offset : offset + length] for offset in range(0, len(content), length)
    ]
    chunks = list(
        enumerate([chunk for text in substrings for chunk in ("", text)], start=2**62)
    )
    actual = parse_csv_chunks(
        make_df(spark, chunks[::-1], TABLE_SCHEMAS["review_dump"])
    )
    assert_same_rows(actual, numbered_records(content))


def test_empty_dump_returns_no_rows(spark, no_rows):
    assert as_rows(ingest.import_reviews_csv(spark, no_rows)) == []


def test_resume_from_csv_completes_results_and_is_idempotent(
    spark, worked_example, tmp_path
):
    (tmp_path / "old.csv").write_text("bm25_mse,offering_id,row_id\n0,99,0\n,5,77\n")
    job = evaluation.resume_from_results_csv
    output_dir = f"{tmp_path}/out"
    results = sorted(
        as_rows(job(spark, worked_example, output_dir, f"{tmp_path}/old.csv"))
    )
    assert results[0][:3] == (0, 99, 0.0) and results[-1] == (77, 5, None, None)
    assert len(results) == 9 and not any(None in row for row in results[:-1])
    assert_same_rows(job(spark, worked_example, output_dir), results, tolerance=0)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_imported_reviews_are_numbered_in_file_order(spark, tmp_path, line_end):
    source_dir = tmp_path / "csv"
    source_dir.mkdir()
    texts = [f'review {i}, "quoted"\nsecond line\\' for i in range(30)]
    for name, file_texts in {
        "a.csv": texts[:4],
        "b.csv": texts[4:25],
        "c.csv": texts[25:],
    }.items():
        with (source_dir / name).open("w", newline="") as file:
            records = [
                ("", "text", "offering_id"),
                *(("unused", text, 7) for text in file_texts),
            ]
            csv.writer(file, lineterminator=line_end).writerows(records)

    reviews = ingest.create_reviews_table(spark, str(tmp_path), str(source_dir))
    assert_same_rows(
        reviews, [(i, 7, None, None, text, None) for i, text in enumerate(texts)]
    )
    with pytest.raises(FileExistsError, match="already exists"):
        ingest.create_reviews_table(spark, str(tmp_path), str(source_dir))


def test_results_import_handles_missing_and_mixed_case_model_columns(spark, tmp_path):
    (tmp_path / "errors.csv").write_text(
        "row_id,offering_id,EM1_mse\n1,10,0.5\n2,20,\n"
    )
    results = ingest.create_results_table(
        spark, str(tmp_path), str(tmp_path / "errors.csv")
    )
    assert_same_rows(results, [(1, 10, None, 0.5), (2, 20, None, None)])
