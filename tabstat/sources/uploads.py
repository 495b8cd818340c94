"""Ingestion of uploaded files (zipped CSVs or Excel workbooks) into a single typed table.

Spark has no built-in data source for either format. Python tasks only parse each file into string cells;
type casting and quarantining of unreadable files are done in Spark.
"""

import csv
import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import islice
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import NumericType, StructType

from tabstat.frames import select_columns
from tabstat.functions.scalars import parse
from tabstat.operators.joins import join_lookup
from tabstat.scratch import materialize

# A file's records in order, header first, as (row number, cells by column index) pairs.
Records = Iterator[tuple[int, dict[int, str | None]]]

_CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    csv.Error,
    ElementTree.ParseError,
    EOFError,
    OSError,
    LookupError,
    ValueError,
    RuntimeError,
)
_RECORDS_PER_BATCH = 4096


class _TextCell(str):
    """A workbook cell stored as text. It is never parsed as a number, even if it looks numeric."""


@dataclass(frozen=True)
class LoadResult:
    """The records from all readable files, and one row with the error for each unreadable file."""

    rows: DataFrame
    unreadable: DataFrame


def read_uploads(spark: SparkSession, pattern: str) -> DataFrame:
    """Read files matching ``pattern`` as an uploads table, using a hash of each path as the file id."""
    files_df = spark.read.format("binaryFile").load(pattern)
    return select_columns(
        files_df, [], file_id="xxhash64(path)", file_name="path", content="content"
    )


def load_archives(uploads: DataFrame, schema: str) -> LoadResult:
    """Load the CSV file inside each '.zip' upload, matching the columns of ``schema`` by header name."""
    return _load_uploads(
        uploads.where("endswith(file_name, '.zip')"), schema, _read_archive_records
    )


def load_workbooks(uploads: DataFrame, schema: str) -> LoadResult:
    """Load the first sheet of each '.xlsx' upload, matching the columns of ``schema`` by header name."""
    return _load_uploads(
        uploads.where("endswith(file_name, '.xlsx')"), schema, _read_workbook_records
    )


def _load_uploads(
    uploads: DataFrame, schema: str, read_records: Callable[[zipfile.ZipFile], Records]
) -> LoadResult:
    fields = StructType.fromDDL(schema)
    is_numeric = {
        field.name: isinstance(field.dataType, NumericType) for field in fields
    }
    raw_schema = StructType.fromDDL(
        "file_id bigint, file_name string, row_no int, cells array<string>, problem string"
    )
    arrow_schema = to_arrow_schema(raw_schema)

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            (file_id.as_py(), file_name.as_py(), *record)
            for batch in batches
            for file_id, file_name, content in zip(*batch.columns)
            for record in _parse_upload(content.as_py(), is_numeric, read_records)
        )
        while chunk := list(islice(rows, _RECORDS_PER_BATCH)):
            yield pa.record_batch(
                [list(column) for column in zip(*chunk)], schema=arrow_schema
            )

    raw_df = materialize(
        uploads.select("file_id", "file_name", "content").mapInArrow(
            parse_batches, raw_schema
        )
    )
    unreadable_df = raw_df.where("problem IS NOT NULL").select(
        "file_id", "file_name", "problem"
    )
    # Corruption may not be detected until the end of a file, after its earlier records have been emitted.
    valid_df = join_lookup(
        raw_df, unreadable_df.select("file_id"), ["file_id"], "left_anti"
    )
    cast_exprs = {
        field.name: parse(f"cells[{i}]", field.dataType.simpleString())
        for i, field in enumerate(fields)
    }
    return LoadResult(
        select_columns(valid_df, ["file_id", "row_no"], **cast_exprs), unreadable_df
    )


def _parse_upload(
    content: bytes, is_numeric: Mapping[str, bool], read_records: Callable
) -> Iterator[tuple]:
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            records = read_records(archive)
            _, header = next(records, (0, {}))
            column_indices = {name: column for column, name in reversed(header.items())}
            for row_no, cells in records:
                selected_cells = (
                    (name, cells.get(column_indices.get(name))) for name in is_numeric
                )
                yield row_no, [
                    None if is_numeric[name] and type(cell) is _TextCell else cell
                    for name, cell in selected_cells
                ], None
    except _CORRUPT_FILE_ERRORS as error:
        yield None, None, f"{type(error).__name__}: {error}"


def _read_archive_records(archive: zipfile.ZipFile) -> Records:
    members = [
        name
        for name in archive.namelist()
        if not name.endswith("/") and not name.startswith("__MACOSX/")
    ]
    csv_members = [name for name in members if name.lower().endswith(".csv")] or members
    if len(csv_members) != 1:
        raise ValueError(f"expected one CSV file, found {len(csv_members)}")
    csv.field_size_limit(2**31 - 1)
    with io.TextIOWrapper(
        archive.open(csv_members[0]), encoding="utf-8-sig", newline=""
    ) as lines:
        for row_no, record in enumerate(filter(None, csv.reader(lines))):
            yield row_no, dict(enumerate(record))


def _read_workbook_records(archive: zipfile.ZipFile) -> Records:
    sheet_path, shared_strings = _find_first_sheet(archive)
    row_number = 0
    with archive.open(sheet_path) as stream:
        for _, row in ElementTree.iterparse(stream):
            if not row.tag.endswith("}row"):
                continue
            row_number = int(row.get("r", row_number + 1))
            cells, column = {}, 0
            for cell in row:
                column = (
                    _parse_column_number(cell.get("r"))
                    if "r" in cell.attrib
                    else column + 1
                )
                cells[column] = _parse_cell_text(cell, shared_strings)
            yield row_number - 1, cells
            row.clear()


def _find_first_sheet(archive: zipfile.ZipFile) -> tuple[str, list[str]]:
    """Return the archive path of the first sheet and the workbook's shared string table."""
    members, shared_strings = {}, []
    for relationship in ElementTree.fromstring(
        archive.read("xl/_rels/workbook.xml.rels")
    ):
        member = posixpath.normpath(
            posixpath.join("/xl", relationship.attrib["Target"])
        ).lstrip("/")
        members[relationship.attrib["Id"]] = member
        if relationship.attrib["Type"].endswith("/sharedStrings"):
            shared_strings = [
                _parse_rich_text(item)
                for item in ElementTree.fromstring(archive.read(member))
            ]
    first_sheet = ElementTree.fromstring(archive.read("xl/workbook.xml")).findall(
        "{*}sheets/{*}sheet"
    )[0]
    (relationship_id,) = (
        value for name, value in first_sheet.attrib.items() if name.endswith("}id")
    )
    return members[relationship_id], shared_strings


def _parse_column_number(cell_ref: str) -> int:
    number = 0
    for letter in cell_ref.rstrip("0123456789"):
        number = number * 26 + ord(letter) - ord("A") + 1
    return number


def _parse_cell_text(
    cell: ElementTree.Element, shared_strings: Sequence[str]
) -> str | None:
    cell_type = cell.get("t")
    if cell_type == "inlineStr":
        return _TextCell("".join(map(_parse_rich_text, cell.findall("{*}is"))))
    value = cell.findtext("{*}v")
    if not value or cell_type == "e":
        return None
    return _TextCell(shared_strings[int(value)]) if cell_type == "s" else value


def _parse_rich_text(item: ElementTree.Element) -> str:
    """Concatenate rich text runs and decode the ``_xHHHH_`` escapes used for control characters and underscores."""
    runs = item.findall("{*}t") + item.findall("{*}r/{*}t")
    text = "".join(run.text or "" for run in runs)
    return re.sub(r"_x(00[0-9A-Fa-f]{2})_", lambda match: chr(int(match[1], 16)), text)
