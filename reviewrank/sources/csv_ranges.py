"""Read a multiline CSV file in parallel, without a full shuffle.

Spark's text reader splits a file into byte ranges and assigns each line to exactly one of them, so
a split inside a multibyte character is safe. A task cannot know whether its first line continues a
quoted field, so it scans speculatively for both cases: starting outside and inside quotes. One
summary row per range then resolves the actual quote state and the record offset. Only the few
records that span chunks of a range are shuffled for reassembly.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import csv
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from reviewrank.sources.scratch import stage, stage_and_aggregate

PIECE_BYTES = 256 << 10

# A field is quoted only if it starts with a quote. Anything after the closing quote is literal text.
_UNQUOTED = r'(?:[^,"][^,]*)?'
_REST_OF_QUOTED = rf'(?:[^"]|"")*"{_UNQUOTED}'
_FIELD = rf'(?:"{_REST_OF_QUOTED}|{_UNQUOTED})'

# Patterns for a line that ends a record, when it starts outside and inside quotes respectively.
_ENDS_RECORD = [rf"\A{first}(?:,{_FIELD})*\z" for first in (_FIELD, _REST_OF_QUOTED)]

# Bytes before ``head_end`` continue an earlier record, and those from ``tail_start`` on begin one
# that ends in a later chunk. ``before`` and ``after`` are running counts of the records started in
# the range, taken at the start and end of the chunk.
_COUNT_FIELDS = dict.fromkeys(["head_end", "tail_start", "before", "after"], pa.int64())
_CHUNK_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "first_byte": pa.int64(),
        "piece": pa.int64(),
        "text": pa.binary(),
        "cases": pa.list_(pa.struct({**_COUNT_FIELDS, "ends_quoted": pa.bool_()})),
    }
)

_RANGE_KEYS = ["file", "first_byte"]


def read_in_ranges(
    spark: SparkSession, path: str, header: Sequence[str], wanted: Sequence[int]
) -> DataFrame:
    """Return ``record_no`` and a string column ``field<i>`` for each header index in ``wanted``.

    Records are numbered from 0, by file name and position in the file. They end at LF or CRLF, and
    empty lines are skipped. Every file must be UTF-8 and start with this header.
    """
    lines = spark.read.text(path, lineSep="\n").selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start first_byte",
        "binary(value) line",
    )
    scan = partial(_scan_ranges, piece_bytes=PIECE_BYTES)
    chunks = stage(lines.mapInArrow(scan, from_arrow_schema(_CHUNK_SCHEMA)))
    # Safe to broadcast: there is one row per scan task, and the driver already tracks those.
    resolved = chunks.join(F.broadcast(_place_ranges(chunks)), _RANGE_KEYS)
    resolved = resolved.withColumn("case", F.get("cases", "starts_quoted")).select(
        "*", "case.*"
    )
    schema = ", ".join(["record_no long", *(f"field{i} string" for i in wanted)])
    parse = partial(_parse_chunks, header=list(header), wanted=list(wanted))
    return (
        _extract_complete_records(resolved)
        .unionByName(_reassemble_split_records(resolved))
        .mapInArrow(parse, schema)
    )


def _place_ranges(pieces: DataFrame) -> DataFrame:
    """Resolve each range's ``starts_quoted`` and record offsets, ``in_file`` and ``in_others``."""
    window = "OVER (PARTITION BY file ORDER BY first_byte)"
    if_outside, if_inside = (f"int(cases[{case}].ends_quoted)" for case in (0, 1))
    # A range either resets the quote state (both cases end alike), or preserves or flips it.
    last_reset = f"last(if({if_outside} = {if_inside}, {if_outside} - flips, NULL), true) {window}"
    columns = {
        "flips": f"sum(int({if_outside} > {if_inside})) {window}",
        "ends_quoted": f"int(pmod(coalesce({last_reset}, 0) + flips, 2))",
        "starts_quoted": f"lag(ends_quoted, 1, 0) {window}",
        "is_cut_off": f"ends_quoted = 1 AND lead(first_byte) {window} IS NULL",
        "n": "cases[starts_quoted].after",
        "in_file": f"sum(n) {window} - n",
        "n_data": "n - int(in_file = 0 AND n > 0)",
        "in_others": "sum(n_data) OVER (ORDER BY file, first_byte) - greatest(in_file + n - 1, 0)",
    }
    ranges = pieces.groupBy(_RANGE_KEYS).agg(F.max_by("cases", "piece").alias("cases"))
    for name, sql in columns.items():
        ranges = ranges.withColumn(name, F.expr(sql))
    ranges, stats = stage_and_aggregate(
        ranges, "min(if(is_cut_off, file, NULL)) AS cut_off"
    )
    if stats.cut_off:
        raise ValueError(f"The file {stats.cut_off} ends inside a quoted field")
    return ranges.select(*_RANGE_KEYS, "starts_quoted", "in_file", "in_others")


def _extract_complete_records(chunks: DataFrame) -> DataFrame:
    """Return the ``text`` of each chunk's ``n`` complete records, from file index ``first``."""
    return chunks.selectExpr(
        "file",
        "in_others",
        "in_file + before AS first",
        "after - before - int(tail_start < length(text)) AS n",
        "substr(text, int(head_end) + 1, int(tail_start - head_end)) AS text",
    ).where("n > 0")


def _reassemble_split_records(chunks: DataFrame) -> DataFrame:
    """Reassemble records that span chunks, with the schema of ``_extract_complete_records``."""
    head = "(in_file + before - 1 AS first, substr(text, 1, int(head_end)) AS part)"
    tail = "(in_file + after - 1 AS first, substr(text, int(tail_start) + 1) AS part)"
    parts = "sort_array(collect_list((first_byte, piece, string(part) AS part))).part"
    return (
        chunks.selectExpr(
            *_RANGE_KEYS, "piece", "in_others", f"inline(array({head}, {tail}))"
        )
        .where("length(part) > 0")
        .groupBy("file", "in_others", "first")
        .agg(F.expr("1L AS n"), F.expr(f"binary(array_join({parts}, '')) AS text"))
    )


def _scan_ranges(
    batches: Iterator[pa.RecordBatch], piece_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate a task's lines into chunks, tracking both parse states through each range."""
    current_key, n_chunks, cases = None, 0, []
    for batch in batches:
        for rows in _pieces(batch, piece_bytes):
            if (
                range_key := rows[:1].select(_RANGE_KEYS).to_pylist()[0]
            ) != current_key:
                current_key, n_chunks = range_key, 0
                cases = [
                    {"after": 0, "ends_quoted": quoted} for quoted in (False, True)
                ]
            cases = _advance_parse_states(rows["line"], cases)
            n_chunks = n_chunks + 1
            text = b"\n".join([*rows["line"].to_pylist(), b""])
            chunk = {**range_key, "piece": n_chunks, "text": text, "cases": cases}
            yield pa.RecordBatch.from_pylist([chunk], _CHUNK_SCHEMA)


def _pieces(batch: pa.RecordBatch, piece_bytes: int) -> Iterator[pa.RecordBatch]:
    """Split a batch into single-range chunks of at most ``piece_bytes`` plus one line."""
    is_split = (
        np.diff(
            np.cumsum(pc.binary_length(batch["line"]).to_numpy() + 1) // piece_bytes
        )
        > 0
    )
    for name in _RANGE_KEYS:
        is_split |= pc.not_equal(batch[name][1:], batch[name][:-1]).to_numpy(
            zero_copy_only=False
        )
    boundaries = [0, *(np.flatnonzero(is_split) + 1).tolist(), len(batch)]
    return (batch[start:end] for start, end in pairwise(boundaries))


def _advance_parse_states(lines: pa.Array, cases: list[dict]) -> list[dict]:
    """Advance each speculative parse state in ``cases`` through the next chunk."""
    from_outside, from_inside, has_content = (
        ~pc.match_substring_regex(lines, pattern).to_numpy(zero_copy_only=False)
        for pattern in (*_ENDS_RECORD, r"\A\r*\z")
    )
    flips = np.cumsum(from_outside & ~from_inside)
    last_reset = np.maximum.accumulate(
        np.where(from_outside == from_inside, range(len(lines)), -1)
    )
    line_ends = np.cumsum(pc.binary_length(lines).to_numpy() + 1)

    def advance_state(state: dict) -> dict:
        starts_quoted = state["ends_quoted"]
        base = np.where(
            last_reset < 0, starts_quoted, from_outside[last_reset] - flips[last_reset]
        )
        ends_quoted = (base + flips) % 2 == 1
        begins_record = has_content & ~np.append(starts_quoted, ends_quoted[:-1])
        record_ends = line_ends[~ends_quoted].tolist()
        head_end = [*record_ends, int(line_ends[-1])][0] if starts_quoted else 0
        return {
            "head_end": head_end,
            "tail_start": [head_end, *record_ends][-1],
            "before": state["after"],
            "after": state["after"] + int(begins_record.sum()),
            "ends_quoted": bool(ends_quoted[-1]),
        }

    return list(map(advance_state, cases))


def _parse_chunks(
    batches: Iterator[pa.RecordBatch], header: list[str], wanted: list[int]
) -> Iterator[pa.RecordBatch]:
    names = [f"field{i}" for i in range(len(header))]
    convert_opts = csv.ConvertOptions(
        column_types=dict.fromkeys(names, pa.string()),
        null_values=[""],
        strings_can_be_null=True,
    )
    for chunk in (
        batch[i : i + 1].to_pylist()[0] for batch in batches for i in range(len(batch))
    ):
        # Prepend an empty line so a field's leading U+FEFF is not mistaken for a byte order mark.
        text = b"\n" + chunk["text"]
        first = chunk["first"]
        read_opts = csv.ReadOptions(
            column_names=names, block_size=len(text) + 1, use_threads=False
        )
        parse_opts = csv.ParseOptions(newlines_in_values=True)
        records = csv.read_csv(pa.py_buffer(text), read_opts, parse_opts, convert_opts)
        if len(records) != chunk["n"]:
            raise ValueError(
                f"The file {chunk['file']} has a CR without LF outside quotes"
            )
        if (
            first == 0
            and [name or "" for name in records[:1].to_pylist()[0].values()] != header
        ):
            raise ValueError(
                f"The file {chunk['file']} does not have the header {header}"
            )
        record_numbers = pa.array(
            chunk["in_others"] + first - 1 + np.arange(len(records))
        )
        numbered = records.select(wanted).add_column(0, "record_no", record_numbers)
        yield from numbered[int(first == 0) :].to_batches()
