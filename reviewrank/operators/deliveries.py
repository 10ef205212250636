"""Parse records from incoming CSV files, or from one large file split into chunks.

Files have varying headers and may be malformed, which Spark's CSV reader cannot report per record.
Instead, each file is one row, and two regexes split it into records and fields in the JVM.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewrank.operators.joins import lookup_join
from reviewrank.operators.ordering import with_row_numbers, with_running_totals
from reviewrank.sources.scratch import stage

REQUIRED_COLUMNS = ("offering_id", "ratings", "title", "text")

# Matches a record up to the next unquoted line break. An unclosed quote extends to end of file.
_RECORD_PATTERN = r'(?:[^"\r\n]++|"[^"]*+"?|\r(?!\n))++'
# Matches a field and its trailing comma. An escaped quote ("") parses as adjacent quoted segments.
_FIELD_PATTERN = r'((?:[^",]++|"[^"]*+"?)*+)(?:,|\z(?<!\G))'
_BALANCED_QUOTES_PATTERN = r'\A(?:[^"]++|"[^"]*+")*+\z'
# Matches a line fragment, up to and including the next unquoted LF.
_LINE_PATTERN = r'(?:[^"\n]++|"[^"]*+"?)++\n?|\n'


def parse_csv_files(files: DataFrame) -> DataFrame:
    """Parse each ``(file_id, csv_text)`` into one row per record, excluding the header.

    Returns ``file_id``, ``record_no``, the required columns, the raw ``record`` and the rejection
    ``reason``. Valid records have a null reason; rejected records have null required columns.
    """
    header = F.transform(_fields(F.get("records", 0)), _unquote)
    records = (
        files.select(
            "file_id",
            _extract_all(F.col("csv_text"), _RECORD_PATTERN, 0).alias("records"),
        )
        .withColumn("header", header)
        .select(
            "file_id",
            "header",
            F.posexplode_outer("records").alias("record_no", "record"),
        )
        .filter("record_no > 0")
        .withColumn("fields", _fields(F.col("record")))
        .withColumns({name: _get_field_value(name) for name in REQUIRED_COLUMNS})
        .withColumn("reason", _get_rejection_reason())
    )
    valid_values = {
        name: F.when(F.col("reason").isNull(), F.col(name)) for name in REQUIRED_COLUMNS
    }
    valid_values["offering_id"] = valid_values["offering_id"].try_cast("bigint")
    return records.withColumns(valid_values).select(
        "file_id",
        F.col("record_no").cast("bigint"),
        *REQUIRED_COLUMNS,
        "reason",
        "record",
    )


def parse_csv_chunks(chunks: DataFrame) -> DataFrame:
    """Parse one well-formed, chunked file into a zero-based ``review_id`` and the required columns.

    The file consists of each chunk's ``csv_text`` in ascending ``piece_id`` order and is never
    materialized in full. Required columns missing from the header are null.
    """
    lines = stage(_split_chunks_into_lines(chunks))
    header = (
        lines.orderBy("line")
        .limit(1)
        .select(F.transform(_fields(F.col("record")), _unquote))
    )
    column_names = F.lit((header.first() or [[]])[0]).cast("array<string>")
    return (
        with_row_numbers(lines, "line", "record_no")
        .filter("record_no > 0")
        .select(
            "record_no",
            column_names.alias("header"),
            _fields(F.col("record")).alias("fields"),
        )
        .withColumns({name: _get_field_value(name) for name in REQUIRED_COLUMNS})
        .withColumn("offering_id", F.col("offering_id").cast("bigint"))
        .selectExpr("record_no - 1 AS review_id", *REQUIRED_COLUMNS)
    )


def _split_chunks_into_lines(chunks: DataFrame) -> DataFrame:
    """Return ``(line, record)`` for each non-empty line, splitting only on unquoted line breaks.

    A chunk starts inside a quoted field if an odd number of quotes precedes it. Line endings are
    counted for both cases, so two running totals over the per-chunk counts give each chunk's
    initial quote state and line offset.
    """
    n_unquoted_newlines = (
        """regexp_count(regexp_replace(csv_text, '"[^"]*+"?', ''), '\\n')"""
    )
    counts = stage(
        chunks.selectExpr(
            "piece_id",
            """regexp_count(csv_text, '"') AS n_quotes""",
            f"{n_unquoted_newlines} AS n_ends",
            "regexp_count(csv_text, '\\n') AS n_breaks",
        )
    )
    quote_totals = stage(
        with_running_totals(counts, "piece_id", {"quotes_before": F.col("n_quotes")})
    )
    n_line_ends = F.expr("if(quotes_before % 2 = 0, n_ends, n_breaks - n_ends)")
    offsets = stage(
        with_running_totals(quote_totals, "piece_id", {"lines_before": n_line_ends})
    )

    # Prepend a quote so that the regex can resume inside a quoted field. It is stripped below.
    prefixed_text = F.expr("""repeat('"', int(quotes_before % 2)) || csv_text""")
    fragment = "substr(fragment, if(at = 0, 1 + int(quotes_before % 2), 1)) AS fragment"
    full_line = F.expr(
        "array_join(sort_array(collect_list((piece_id, fragment))).fragment, '')"
    )
    return (
        lookup_join(chunks, offsets, "piece_id", bound=offsets)
        .select(
            "*",
            F.posexplode(_extract_all(prefixed_text, _LINE_PATTERN, 0)).alias(
                "at", "fragment"
            ),
        )
        .selectExpr("lines_before + at AS line", "piece_id", fragment)
        .groupBy("line")
        .agg(F.regexp_replace(full_line, r"\r?\n\z", "").alias("record"))
        .filter("record != ''")
    )


def _extract_all(text: Column, pattern: str, group: int) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), group)


def _fields(record: Column) -> Column:
    return _extract_all(F.concat(record, F.lit(",")), _FIELD_PATTERN, 1)


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unquoted).otherwise(field)


def _get_field_value(name: str) -> Column:
    field = F.get("fields", (F.array_position("header", name) - 1).cast("int"))
    return F.nullif(_unquote(field), F.lit(""))


def _get_rejection_reason() -> Column:
    missing_columns = F.array_except(F.lit(list(REQUIRED_COLUMNS)), "header")
    offering_id = F.col("offering_id")
    is_integer = (
        offering_id.rlike(r"\A-?[0-9]+\z") & offering_id.try_cast("bigint").isNotNull()
    )
    return (
        F.when(F.size(missing_columns) > 0, "missing_column")
        .when(~F.col("record").rlike(_BALANCED_QUOTES_PATTERN), "unclosed_quote")
        .when(F.size("fields") != F.size("header"), "wrong_field_count")
        .when(offering_id.isNotNull() & ~is_integer, "bad_offering_id")
    )
