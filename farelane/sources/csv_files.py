"""Read folders of CSV files, matching columns by each file's header and quarantining invalid records.

Spark's CSV reader matches columns by position across files, supports only one null token, and can't split files with
multiline fields. This module parses files into records and fields with string expressions instead.

The dialect is RFC 4180: comma delimiters, double quotes escaped by doubling, LF or CRLF, and an optional BOM.
Blank lines are skipped and fields aren't trimmed. An unclosed quote makes the rest of its file one invalid record.
Invalid records are quarantined in full as numbered lines, so they never have to fit into a single value.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    col,
    collect_list,
    concat,
    expr,
    get,
    isnotnull,
    isnull,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode_outer,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    substring,
    substring_index,
    transform,
    when,
)

from farelane.operators.keyed import join_group_aggregates
from farelane.sources.files import read_file_stream, list_files, escape_glob
from farelane.sources.scratch import materialize, materialize_with_metrics
from farelane.sources.stored_table import StoredTable

# Values parsed as null, whether or not they are quoted.
NULL_TOKENS = ("", "NA", "N/A", "NaN", "NULL", "null")
# Larger files are read line by line across multiple tasks.
MAX_WHOLE_FILE_BYTES = 8 * 2**20
# Larger multiline records (e.g. from two stray quotes) are rejected without concatenating their lines.
MAX_RECORD_BYTES = 64 * 2**20

_CSV_PATTERN = "*.[cC][sS][vV]"
_INTEGER_PATTERN = r"\A-?\d++\z"
_PATTERNS_BY_TYPE = {
    "int": _INTEGER_PATTERN,
    "bigint": _INTEGER_PATTERN,
    "double": r"\A-?(?:\d++\.?\d*+|\.\d++)\z",
}
_RECORD_PATTERN = r'(?!\z)((?:"[^"]*+"?|[^"\r\n]++|\r(?!\n|\z))*+)(?:\r?\n|\r?\z)'
_REJECT_COLUMNS = ("problem", "first_line", "line_number", "line_text")
_FIELD_PATTERN = r'((?:"[^"]*+"|[^",]++)*+),'


class CsvField(NamedTuple):
    """A declared column: its exact header name, output column name and type (string, int, bigint or double)."""

    header: str
    column: str
    data_type: str


def load_csv(
    spark: SparkSession, folder: str, fields: Sequence[CsvField], rejects_path: str
) -> DataFrame:
    """Return a folder's valid CSV records with their ``file``, and overwrite the rejects table with the rest."""
    records = materialize(read_csv(spark, folder, fields), "csv")
    StoredTable(spark, rejects_path).overwrite(rejected_lines(records))
    return valid_records(records)


def valid_records(records: DataFrame) -> DataFrame:
    """Return the valid records from `read_csv`, with ``file`` and the declared columns."""
    return records.filter("problem is null").drop(*_REJECT_COLUMNS)


def rejected_lines(records: DataFrame) -> DataFrame:
    """Return each rejected line's ``file``, ``problem``, ``first_line``, ``line_number`` and ``line_text``."""
    return records.filter("problem is not null").select("file", *_REJECT_COLUMNS)


def rejected_records(records: DataFrame) -> DataFrame:
    """Return one row per invalid record: the first of its `rejected_lines`."""
    return rejected_lines(records).filter("line_number = first_line")


def file_name() -> Column:
    """Return the basename of the path in ``file``."""
    return substring_index("file", "/", -1)


def read_csv(
    spark: SparkSession,
    folder: str,
    fields: Sequence[CsvField],
    whole_file_bytes: int = MAX_WHOLE_FILE_BYTES,
    record_bytes: int = MAX_RECORD_BYTES,
) -> DataFrame:
    """Read the records after each file's header: one row per valid record and one per line of an invalid record.

    Valid records have ``file`` and the declared columns. Missing columns are null; undeclared ones are dropped.
    Invalid records have a ``problem``: 'unclosed_quote', 'field_count', 'too_long' or 'bad_<column>'. ``line_text`` is
    the raw line without its line ending. Line numbers are 1-based, and ``first_line`` is where the record starts.
    """
    files = _with_small_file_content(
        list_files(spark, folder, _CSV_PATTERN), whole_file_bytes
    )
    return parse_csv(files, fields, record_bytes)


def read_csv_stream(
    spark: SparkSession,
    folder: str,
    files_per_batch: int,
    whole_file_bytes: int = MAX_WHOLE_FILE_BYTES,
) -> DataFrame:
    """Stream CSV files as they arrive in a folder. Pass each micro-batch to `parse_csv`."""
    return _with_small_file_content(
        read_file_stream(spark, folder, _CSV_PATTERN, files_per_batch), whole_file_bytes
    )


def parse_csv(
    files: DataFrame, fields: Sequence[CsvField], record_bytes: int = MAX_RECORD_BYTES
) -> DataFrame:
    """Parse rows of ``path`` and ``content`` as in `read_csv`. Files flagged ``is_large`` are read from their path."""
    records = _parse_small_files(files.filter("not is_large"), fields)
    # The text reader needs a list of paths. This collects only paths Spark has already listed, not file contents.
    large_files = [
        escape_glob(row.path)
        for row in files.filter("is_large").select("path").collect()
    ]
    if large_files:
        records = records.unionByName(
            _parse_large_files(files.sparkSession, large_files, fields, record_bytes)
        )
    return _parse_and_validate_fields(records, fields)


def _with_small_file_content(files: DataFrame, whole_file_bytes: int) -> DataFrame:
    """Keep ``content`` for small files only. The length filter is pushed down, so large files are never loaded."""
    small = files.filter(col("length") <= whole_file_bytes).selectExpr(
        "path", "false as is_large", "content"
    )
    return small.union(
        files.filter(col("length") > whole_file_bytes).selectExpr(
            "path", "true", "null"
        )
    )


def _parse_small_files(files: DataFrame, fields: Sequence[CsvField]) -> DataFrame:
    text = expr(
        "string(if(startswith(content, X'EFBBBF'), substring(content, 4), content))"
    )
    # One flag per line, true where a record starts. Only needed to number lines when there are multiline records.
    start_flags = r"flatten(transform(records, record -> transform(split(record, '\n'), (line, nth) -> nth = 0)))"
    start_lines = f"filter(transform({start_flags}, (is_start, at) -> if(is_start, at + 1, 0)), number -> number > 0)"
    line_numbers = rf"if(contains(array_join(records, ''), '\n'), {start_lines}, sequence(1, size(records)))"
    return (
        files.select(col("path").alias("file"), text.alias("text"))
        .withColumn("records", regexp_extract_all("text", lit(_RECORD_PATTERN), 1))
        .withColumn(
            "n_blank",
            regexp_count(regexp_extract("text", r"\A(?:\r?\n)*+", 0), lit("\n")),
        )
        .withColumn("layout", _layout(get("records", col("n_blank")), fields))
        .withColumn(
            "numbered",
            expr(
                f"slice(arrays_zip(records, {line_numbers}), n_blank + 2, size(records))"
            ),
        )
        .selectExpr("file", "layout", "inline_outer(numbered) as (record, line_number)")
        .filter("record != ''")
        .selectExpr("*", "bigint(line_number) as first_line", "string(null) as problem")
    )


def _parse_large_files(
    spark: SparkSession, paths: list[str], fields: Sequence[CsvField], record_bytes: int
) -> DataFrame:
    # Lines are ordered by split offset, then by ID within the split. Materializing keeps the generated IDs stable.
    lines = spark.read.text(paths, lineSep="\n").select(
        expr("url_decode(replace(_metadata.file_path, '+', '%2B')) as file"),
        expr("_metadata.file_block_start as split"),
        monotonically_increasing_id().alias("nth"),
        col("value").alias("record"),
        _has_odd_quotes(col("value")).cast("int").alias("odd"),
    )
    lines, metrics = materialize_with_metrics(lines, "csv-lines", odd=F.sum("odd"))
    running_window = "over (partition by file order by split)"
    splits = (
        lines.groupBy("file", "split")
        .agg(
            expr("count(*) as n_lines"),
            expr("max(nth) as last"),
            expr("sum(odd) as n_odd"),
        )
        .withColumn("shift", expr(f"sum(n_lines) {running_window} - last"))
        .withColumn("odd_before", expr(f"sum(n_odd) {running_window} - n_odd"))
    )
    lines = join_group_aggregates(lines, splits, ["file", "split"]).withColumn(
        "line_number", expr("nth + shift")
    )
    records = (
        _join_quoted_lines(lines, record_bytes)
        if metrics["odd"]
        else _as_records(lines)
    )
    records = records.withColumn("record", regexp_replace("record", r"\r\z", ""))
    records = records.filter("record != '' or problem is not null")

    headers = records.groupBy("file").agg(
        F.min(struct("line_number", "record")).alias("header")
    )
    layout = _layout(col("header.record"), fields)
    headers = headers.select(
        "file", col("header.line_number").alias("header_line"), layout
    )
    problem = "if(problem = 'too_long' and n_fields != layout.width, 'field_count', problem) as problem"
    data_records = join_group_aggregates(records, headers, "file").filter(
        "first_line > header_line"
    )
    return data_records.selectExpr(
        "file", "layout", "record", "line_number", "first_line", problem
    )


def _as_records(lines: DataFrame) -> DataFrame:
    default_columns = (
        "line_number as first_line",
        "string(null) as problem",
        "bigint(null) as n_fields",
    )
    return lines.selectExpr("file", "record", "line_number", *default_columns)


def _join_quoted_lines(lines: DataFrame, record_bytes: int) -> DataFrame:
    """Reassemble multiline records, each of which starts and ends on a line with an odd number of quotes.

    Unclosed or oversized records remain separate lines, each tagged with the record's ``problem``.
    """
    odd_before = expr(
        "odd_before + sum(odd) over (partition by file, split order by nth) - odd"
    )
    recounted = materialize(
        lines.filter("n_odd > 0").withColumn("odd_before", odd_before),
        "csv-quoted-splits",
    )
    lines = (
        lines.filter("n_odd = 0")
        .unionByName(recounted)
        .withColumn("span", expr("odd_before div 2"))
    )
    in_quotes = expr("odd = 1 or odd_before % 2 = 1")

    requoted_line = concat(expr("""if(odd_before % 2 = 1, '"', '')"""), "record")
    spans = (
        lines.filter(in_quotes)
        .groupBy("file", "span")
        .agg(
            F.min("line_number").alias("first_line"),
            when(F.sum("odd") == 1, "unclosed_quote")
            .when(F.sum(octet_length("record") + 1) > record_bytes, "too_long")
            .alias("problem"),
            (
                F.sum(length(regexp_replace(requoted_line, r'"[^"]*+"?|[^",]++', "")))
                + 1
            ).alias("n_fields"),
        )
    )
    span_lines = join_group_aggregates(lines.filter(in_quotes), spans, ["file", "span"])
    reassembled = (
        span_lines.filter("problem is null")
        .groupBy("file", "span")
        .agg(
            F.min("line_number").alias("line_number"),
            array_join(
                sort_array(collect_list(struct("line_number", "record")))["record"],
                "\n",
            ).alias("record"),
        )
    )
    complete_records = _as_records(lines.filter(~in_quotes)).union(
        _as_records(reassembled)
    )
    return complete_records.union(
        span_lines.filter("problem is not null").select(*complete_records.columns)
    )


def _layout(header: Column, fields: Sequence[CsvField]) -> Column:
    """Return a header's column count (``width``) and the 0-based ``positions`` of declared fields (-1 if missing)."""
    names = _split_fields(header)
    positions = transform(
        lit([field.header for field in fields]),
        lambda name: array_position(names, name) - 1,
    )
    return struct(
        size(names).alias("width"), positions.cast("array<int>").alias("positions")
    ).alias("layout")


def _parse_and_validate_fields(
    records: DataFrame, fields: Sequence[CsvField]
) -> DataFrame:
    problem = when(isnotnull("problem"), col("problem")).when(
        _has_odd_quotes(col("record")), "unclosed_quote"
    )
    problem = problem.when(expr("size(parts) != layout.width"), "field_count")
    raw_columns, typed_columns = {}, {}
    for index, (_, column, data_type) in enumerate(fields):
        raw_columns[f"text_{index}"], text = expr(
            f"get(parts, layout.positions[{index}])"
        ), col(f"text_{index}")
        if data_type == "string":
            typed_columns[column] = when(~text.isin(*NULL_TOKENS), text)
        else:
            typed_columns[column] = when(
                text.rlike(_PATTERNS_BY_TYPE[data_type]), text.try_cast(data_type)
            )
            problem = problem.when(
                isnull(column) & ~text.isin(*NULL_TOKENS), f"bad_{column}"
            )
    # Strip the file's trailing newline, which belongs to no record but is captured by an unclosed quote.
    lines = when(
        isnotnull("problem"), split(regexp_replace("record", r"\r?\n\z", ""), r"\r?\n")
    )
    return (
        records.withColumn("parts", _split_fields(col("record")))
        .withColumns(raw_columns)
        .withColumns(typed_columns)
        .withColumn("problem", problem)
        .select("*", posexplode_outer(lines).alias("line_of_record", "line_text"))
        .withColumn("line_number", expr("bigint(line_number + line_of_record)"))
        .select("file", *typed_columns, *_REJECT_COLUMNS)
    )


def _split_fields(record: Column) -> Column:
    """Split a record into unquoted fields. Most records contain no quotes and take the fast path."""
    raw_fields = regexp_extract_all(concat(record, lit(",")), lit(_FIELD_PATTERN), 1)
    return when(record.contains('"'), transform(raw_fields, _unquote)).otherwise(
        split(record, ",")
    )


def _unquote(field: Column) -> Column:
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"') & field.endswith('"'), unquoted).otherwise(field)


def _has_odd_quotes(text: Column) -> Column:
    return (octet_length(text) - octet_length(replace(text, lit('"')))) % 2 == 1
