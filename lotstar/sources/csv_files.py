"""Strict CSV parsing: each file loads completely or not at all, and values are preserved exactly as written.

Spark's CSV reader is too permissive for a bulk load. It skips blank lines, accepts stray quotes and cannot distinguish
an empty field from a quoted empty string. Input files are therefore read as text and validated against RFC 4180.
All patterns use possessive quantifiers, which keeps matching linear and avoids stack overflows on long fields.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from lotstar.operators.joins import lookup
from lotstar.operators.reshape import union_all
from lotstar.operators.sizing import estimated_bytes, file_count, input_files
from lotstar.sources.folders import Folder
from lotstar.sources.scratch import materialize

# Files up to this size are parsed whole by a single task. Larger files are split across tasks.
WHOLE_FILE_BYTES = 32 * 2**20
# Columns that identify an input file.
FILE_METADATA_COLUMNS = ("file_id", "file_name", "received_at")
# Predicate that distinguishes data records from file status rows in the output of `parse_files`.
IS_RECORD = "status IS NULL"

_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^,"\r\n]*+)'
# Matches up to the next unquoted line ending. An unclosed quote consumes the rest of the file.
_RECORD_PATTERN = r'(?!\z)((?:[^"\r\n]++|\r(?!\n)|"[^"]*+"?+)*+)(?:\r?\n|\z)'
_BAD_ENCODING = "'bad UTF-8'"
_BROKEN_QUOTING = "'broken quoting'"
# If a file has multiple errors, the alphabetically first is reported. This message sorts before all others.
_COMPRESSED = "'a compressed file'"

# Spark decompresses files with these extensions only when reading by line, so they are rejected regardless of size.
_IS_COMPRESSED = (
    r"_metadata.file_name RLIKE r'(?i)\.(gz|gzip|bz2|deflate|lz4|snappy|zst|zstd)\z'"
)
# A file redelivered under the same name gets a new `file_id`.
_FILE_METADATA_EXPRS = (
    "xxhash64(_metadata.file_path, _metadata.file_size, _metadata.file_modification_time) AS file_id",
    "_metadata.file_path AS file_name",
    "cast(_metadata.file_modification_time AS timestamp_ntz) AS received_at",
)


def parse_files(files_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse files given as rows of `FILE_METADATA_COLUMNS` and `content`, skipping headers without validating them.

    The result combines two row types so that a single pass produces both. Each file has a status row with its `status`
    (missing, empty, bad or good), the `reason` if bad and the number of `records` if good. Each record of a good file
    has a data row with a null status and its fields mapped to `columns` by position.
    """
    exploded_df = with_validation_status(files_df, len(columns)).selectExpr(
        *FILE_METADATA_COLUMNS,
        "struct(status, reason, records) AS verdict",
        "explode(array(string(NULL)) || if(status = 'good', record_texts, array())) AS record",
    )
    return _with_fields(exploded_df, columns)


def with_validation_status(files_df: DataFrame, num_fields: int) -> DataFrame:
    """Validate each file's `content`, adding the `record_texts`, `reason`, `status` and `records` columns."""
    body = r"string(substring(binary(content), octet_length(substring_index(content, '\n', 1)) + 2))"
    first_error = f"""CASE
        WHEN {_is_gzip("content")} THEN {_COMPRESSED}
        WHEN NOT is_valid_utf8({body}) THEN {_BAD_ENCODING}
        ELSE array_min(transform(record_texts, record -> {_fault("record", num_fields)})) END"""
    status = """CASE
        WHEN content IS NULL THEN 'missing'
        WHEN content = '' THEN 'empty'
        ELSE nvl2(reason, 'bad', 'good') END"""
    return (
        files_df.selectExpr(
            "*", f"regexp_extract_all({body}, r'{_RECORD_PATTERN}') AS record_texts"
        )
        .selectExpr("*", f"{first_error} AS reason")
        .selectExpr("*", f"{status} AS status")
        .selectExpr(
            "*", "if(status = 'good', bigint(size(record_texts)), NULL) AS records"
        )
    )


def read_folder(
    spark: SparkSession,
    folder: str,
    columns: Sequence[str],
    whole_file_bytes: int = WHOLE_FILE_BYTES,
    only: Sequence[str] | None = None,
    identify: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> DataFrame:
    """Recursively validate the files in a folder and parse the valid ones, in the output format of `parse_files`.

    A file gets the same status whether it is parsed whole or split. If `only` is set, no other paths are opened;
    files that are never opened still get a status row, since a stream would not report them.
    `identify` can override the `FILE_METADATA_COLUMNS` values. It receives each small file as one row, before parsing.
    """
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    )
    is_selected = (
        lit(True) if only is None else col("_metadata.file_path").isin(list(only))
    )
    should_parse = is_selected & ~expr(_IS_COMPRESSED)
    is_large = expr(f"_metadata.file_size > {whole_file_bytes}")
    # By default, Spark would start a task for every few dozen small files, and each would write a small output file.
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        estimated_bytes(files_df) // WHOLE_FILE_BYTES,
    )
    flags_df = files_df.select(
        (should_parse & is_large).alias("large"),
        expr(_IS_COMPRESSED).alias("compressed"),
    )
    counts_df = flags_df.coalesce(num_partitions).selectExpr(
        "count(*)", "count_if(large)", "count_if(compressed)"
    )
    num_scanned, num_large, num_compressed = counts_df.first()

    small_df = files_df.filter(should_parse & ~is_large).selectExpr(
        *_FILE_METADATA_EXPRS, "string(content) AS content"
    )
    # Spark scans files in size order, so without a shuffle the first task would parse all the largest files.
    parsed_df = parse_files(
        identify(small_df.coalesce(num_partitions)).repartition(
            num_partitions, "file_id"
        ),
        columns,
    )
    other_dfs = []
    if num_large:
        lines_df = spark.read.text(folder, lineSep="\n", recursiveFileLookup=True)
        other_dfs.append(
            _parse_split_files(lines_df.filter(should_parse & is_large), columns)
        )
    if num_compressed:
        status_exprs = ("'bad' AS status", f"{_COMPRESSED} AS reason")
        other_dfs.append(
            files_df.filter(_IS_COMPRESSED)
            .selectExpr(*_FILE_METADATA_EXPRS, *status_exprs)
            .coalesce(num_partitions)
        )
    if num_scanned < file_count(files_df):
        other_dfs.append(_get_empty_file_statuses(files_df).coalesce(num_partitions))
    if hidden_paths := Folder(spark, folder).hidden_files():
        other_dfs.append(
            _build_file_statuses(
                spark, hidden_paths, "bad", "'a name that hides it from Spark'"
            )
        )
    return union_all([parsed_df, *map(identify, other_dfs)])


def watch_folder(
    spark: SparkSession, folder: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Stream the `path` of each new file under a folder, without opening the files."""
    schema = "path string, modificationTime timestamp, length bigint, content binary"
    reader = (
        spark.readStream.format("binaryFile")
        .schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
    )
    return (
        reader.option("recursiveFileLookup", True)
        .load(folder)
        .selectExpr("_metadata.file_path AS path")
    )


def write_csv(rows: DataFrame, folder: str) -> int:
    """Write CSV files with headers to a new folder and return the record count.

    Overrides Spark's defaults of trimming values and escaping quotes with a backslash. Whitespace is preserved, nulls
    are written as empty fields and empty strings are quoted.
    """
    observation = Observation()
    rows.observe(observation, count("*").alias("records")).write.csv(
        folder,
        header=True,
        escape='"',
        lineSep="\n",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
    return observation.get.get("records", 0)


def read_csv_preview(
    spark: SparkSession, folder: str, columns: Sequence[str]
) -> DataFrame:
    """Read output files with Spark's permissive CSV reader, which can stop after a few records. For previews only."""
    schema = ", ".join(f"{column} string" for column in columns)
    return spark.read.csv(folder, schema, header=True, escape='"', multiLine=True)


def _get_empty_file_statuses(files_df: DataFrame) -> DataFrame:
    """Return status rows for empty files, which appear in the file listing but not in scan results."""
    spark = files_df.sparkSession
    scanned_df = files_df.selectExpr("_metadata.file_path AS file_name").coalesce(
        spark.sparkContext.defaultParallelism
    )
    return _build_file_statuses(
        spark, input_files(files_df), "empty", "string(NULL)"
    ).join(scanned_df, "file_name", "left_anti")


def _build_file_statuses(
    spark: SparkSession, paths: Sequence[str], status: str, reason: str
) -> DataFrame:
    """Build rows with the given status and reason for files known only by path."""
    paths_df = spark.createDataFrame(pa.table({"path": pa.array(paths, pa.string())}))
    return paths_df.selectExpr(
        "regexp_replace(path, '^file:///', 'file:/') AS file_name"
    ).selectExpr(
        "xxhash64(file_name) AS file_id",
        "file_name",
        "cast(NULL AS timestamp_ntz) AS received_at",
        f"'{status}' AS status",
        f"{reason} AS reason",
    )


def _is_gzip(text: str) -> str:
    return f"startswith(binary({text}), X'1F8B')"


def _fault(record: str, num_fields: int) -> str:
    """Return a SQL expression for a record's validation error, which is null if the record is valid."""
    return (
        rf"CASE WHEN {record} RLIKE r'\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{num_fields - 1}}}+\z' THEN NULL"
        f" WHEN {_is_well_quoted(record)} THEN 'not {num_fields} fields' ELSE {_BROKEN_QUOTING} END"
    )


def _is_well_quoted(record: str) -> str:
    return rf"({record} RLIKE r'\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z')"


def _with_fields(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Split each `record` into columns. Rows with a null record get the file status from `verdict` instead."""
    value = """if(startswith(f, '"'), replace(substr(f, 2, length(f) - 2), '""', '"'), if(f = '', NULL, f))"""
    unquoted = f"transform(regexp_extract_all(record || ',', r'({_FIELD_PATTERN}),'), f -> {value})"
    split_df = df.selectExpr(
        "*",
        """contains(record, '"') AS has_quotes""",
        f"if(has_quotes, {unquoted}, split(record, ',')) AS fields",
    )
    fields = {
        column: f"get(fields, {position})" for position, column in enumerate(columns)
    }
    return split_df.selectExpr(
        *FILE_METADATA_COLUMNS,
        *(
            f"if(record IS NULL, verdict.{name}, NULL) AS {name}"
            for name in ("status", "reason", "records")
        ),
        *(
            f"if(has_quotes OR {field} != '', {field}, NULL) AS {column}"
            for column, field in fields.items()
        ),
    )


def _parse_split_files(text: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse files read line by line across multiple blocks, in the output format of `parse_files`.

    Multiline records are reassembled only after their quoting is validated across the whole file, so an unclosed
    quote cannot pull the rest of a file into a single task.
    """
    lines_df = _lines_with_quote_state(text)
    multiline_df = lines_df.filter("starts_quoted OR ends_quoted")
    balanced_line = (
        """(if(starts_quoted, '"', '') || line || if(ends_quoted, '"', ''))"""
    )
    has_valid_quoting = f"every({_is_well_quoted(balanced_line)}) AND count_if(starts_quoted) = count_if(ends_quoted)"
    file_error = f"""CASE
        WHEN NOT every(is_valid_utf8(line)) THEN {_BAD_ENCODING}
        WHEN NOT ({has_valid_quoting}) THEN {_BROKEN_QUOTING} END"""
    file_errors_df = materialize(
        multiline_df.groupBy("file_id")
        .agg(expr(f"{file_error} AS fault"))
        .filter("fault IS NOT NULL")
    )
    reassembled_df = (
        lookup(multiline_df, file_errors_df.drop("fault"), ["file_id"], "left_anti")
        .groupBy(*FILE_METADATA_COLUMNS, "stretch")
        .agg(
            expr(
                r"array_join(sort_array(collect_list(struct(block, place, line))).line, '\n') AS record"
            )
        )
    )
    single_line_df = lines_df.filter("NOT (starts_quoted OR ends_quoted)").selectExpr(
        *FILE_METADATA_COLUMNS, "line AS record", "is_gzip"
    )
    records_df = union_all(
        [single_line_df, materialize(reassembled_df.drop("stretch"))]
    )

    record_error = (
        f"if(is_valid_utf8(record), {_fault('record', len(columns))}, {_BAD_ENCODING})"
    )
    line_error = f"CASE WHEN is_gzip THEN {_COMPRESSED} WHEN record IS NOT NULL THEN {record_error} END"
    validated_df = records_df.selectExpr("*", f"{line_error} AS fault")
    status_struct = (
        "struct(nvl2(min(fault), 'bad', 'good') AS status, min(fault) AS reason,"
        " nvl2(min(fault), NULL, count(record)) AS records)"
    )
    statuses_df = materialize(
        union_all([validated_df, file_errors_df])
        .groupBy("file_id")
        .agg(
            *(F.min(column).alias(column) for column in FILE_METADATA_COLUMNS[1:]),
            expr(f"{status_struct} AS verdict"),
        )
    )
    invalid_files_df = statuses_df.filter("verdict.status = 'bad'").select("file_id")
    valid_records_df = lookup(
        records_df.filter("record IS NOT NULL"),
        invalid_files_df,
        ["file_id"],
        "left_anti",
    )
    return _with_fields(union_all([statuses_df, valid_records_df]), columns)


def _lines_with_quote_state(text: DataFrame) -> DataFrame:
    """Flag whether each line starts and ends inside a quoted field. The header's `line` is null.

    A line with an odd number of quotes toggles the quote state. Toggles are counted within each block, then offset by
    the running total of the preceding blocks. `stretch` groups the lines from an opening toggle to its closing one.

    A carriage return is part of the line ending only if a line feed follows. The last line has no line feed if the
    line lengths, counting one line feed each, exceed the file size by one byte, ignoring the three-byte BOM that the
    reader strips.
    """
    position_exprs = [
        "_metadata.file_size",
        "_metadata.file_block_start AS block",
        "monotonically_increasing_id() AS place",
    ]
    block_window = (
        "OVER (PARTITION BY file_id, block ORDER BY place ROWS UNBOUNDED PRECEDING)"
    )
    lines_df = materialize(
        text.selectExpr(
            *_FILE_METADATA_EXPRS,
            *position_exprs,
            "value",
            "octet_length(value) + 1 AS bytes",
        )
        .selectExpr(
            "*", f"if(block = 0 AND count(*) {block_window} = 1, NULL, value) AS text"
        )
        .selectExpr("*", f"text IS NULL AND {_is_gzip('value')} AS is_gzip")
        .selectExpr(
            "* EXCEPT (value)",
            """nvl(octet_length(text) - octet_length(replace(text, '"')), 0) & 1 AS flip""",
        )
        .selectExpr("*", f"sum(flip) {block_window} - flip AS flips_in_block")
    )
    file_window = "OVER (PARTITION BY file_id)"
    blocks_df = (
        lines_df.groupBy("file_id", "file_size", "block")
        .agg(
            F.sum("flip").alias("flips"),
            F.sum("bytes").alias("bytes"),
            F.max("place").alias("place"),
        )
        .selectExpr(
            "file_id",
            "block",
            "sum(flips) OVER (PARTITION BY file_id ORDER BY block) - flips AS flips_before",
            f"if(block = max(block) {file_window} AND pmod(sum(bytes) {file_window} - file_size, 3) = 1, place, -1) AS unended",
        )
    )
    ends_with_crlf = r"NOT ends_quoted AND place != unended AND endswith(text, '\r')"
    return lookup(lines_df, materialize(blocks_df), ["file_id", "block"]).selectExpr(
        *FILE_METADATA_COLUMNS,
        "block",
        "place",
        "is_gzip",
        "(flips_before + flips_in_block) div 2 AS stretch",
        "(flips_before + flips_in_block) & 1 = 1 AS starts_quoted",
        "starts_quoted != (flip = 1) AS ends_quoted",
        f"if({ends_with_crlf}, string(substring(binary(text), 1, octet_length(text) - 1)), text) AS line",
    )
