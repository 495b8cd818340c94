"""Tests for reading and writing files. All listings, books and corrupt files are synthetic."""

import io
import zipfile
from datetime import datetime

import pytest

from tabstat.frames import create_local_dataframe
from tabstat.plans.pricing.intake import merge_patches, open_listing_table
from tabstat.sources.files import write_note
from tabstat.sources.keyed_table import KeyedTable
from tabstat.sources.tables import SCHEMAS, read_table
from tabstat.sources.uploads import load_archives, load_workbooks, read_uploads
from tests.support import collect_sorted_rows, write_tables

SPREADSHEET_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
RELATIONSHIPS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def make_zip(members: dict[str, str | bytes]) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def make_uploads_df(spark, suffix, contents):
    return create_local_dataframe(
        spark,
        [(i, f"{i}{suffix}", content) for i, content in enumerate(contents)],
        SCHEMAS["listing_files"],
    )


def test_load_archives_parses_csv_and_reports_unreadable_files(spark):
    header = "\ufeffid,title,rooms,extra,created_on\r\n"
    listings_csv = (
        header + '7," a, ""b""\r\nc\\",2.5,x,2022-03-09 14:05:00\r\n\r\n8,"",3,y\r\n'
    )
    valid_zip = make_zip({"a.csv": listings_csv})
    long_title = "x" * 200_000
    header_only_zip = make_zip({"a.csv": "id\n"})
    invalid_utf8_zip = make_zip({"a.csv": b"id\n" + b"1\n" * 20_000 + b"\xff"})
    contents = [
        valid_zip,
        valid_zip[:-30],
        header_only_zip,
        invalid_utf8_zip,
        make_zip({"a.csv": f"title\n{long_title}"}),
        b"",
    ]
    schema = (
        "id bigint, title string, rooms int, price double, created_on timestamp_ntz"
    )
    result = load_archives(
        make_uploads_df(spark, ".zip", contents).union(
            make_uploads_df(spark, ".txt", [valid_zip])
        ),
        schema,
    )
    assert collect_sorted_rows(result.rows) == [
        (0, 1, 7, ' a, "b"\r\nc\\', None, None, datetime(2022, 3, 9, 14, 5)),
        (0, 2, 8, None, 3, None, None),
        (4, 1, None, long_title, None, None, None),
    ]
    assert [row[0] for row in collect_sorted_rows(result.unreadable)] == [1, 3, 5]


def test_load_workbooks_from_directory(spark, tmp_path):
    def make_inline_cell(cell_ref, text):
        return f'<c r="{cell_ref}" t="inlineStr"><is><t>{text}</t></is></c>'

    sheet_xml = f"""<row r="1">{make_inline_cell("A1", "rooms")}<c r="B1" t="s"><v>0</v></c>{make_inline_cell("AB1", "id")}</row>
        <row r="2"><c r="B2" t="s"><v>1</v></c><c r="AB2"><v>8000000001</v></c></row>
        <row r="5"><c><v>2.5</v></c><c t="e"><v>#N/A</v></c><c r="AB5"><v>8.000000002E9</v></c></row>
        <row><c r="A6"><v>3</v></c>{make_inline_cell("B6", "")}{make_inline_cell("AB6", "12")}</row>"""
    members = {
        "xl/workbook.xml": f"""<workbook {SPREADSHEET_XMLNS} xmlns:r="{RELATIONSHIPS_NS}">
            <sheets><sheet r:id="first"/><sheet r:id="notes"/></sheets></workbook>""",
        "xl/_rels/workbook.xml.rels": f"""<Relationships>
            <Relationship Id="notes" Type="{RELATIONSHIPS_NS}/worksheet" Target="worksheets/sheet1.xml"/>
            <Relationship Id="first" Type="{RELATIONSHIPS_NS}/worksheet" Target="/xl/worksheets/sheet2.xml"/>
            <Relationship Id="words" Type="{RELATIONSHIPS_NS}/sharedStrings" Target="sharedStrings.xml"/></Relationships>""",
        "xl/sharedStrings.xml": f"""<sst {SPREADSHEET_XMLNS}>
            <si><t>l3</t></si><si><r><t> Añ</t></r><r><t>il </t></r></si></sst>""",
        "xl/worksheets/sheet1.xml": f"<worksheet {SPREADSHEET_XMLNS}/>",
        "xl/worksheets/sheet2.xml": f"<worksheet {SPREADSHEET_XMLNS}><sheetData>{sheet_xml}</sheetData></worksheet>",
    }
    (tmp_path / "good.xlsx").write_bytes(make_zip(members))
    (tmp_path / "broken.xlsx").write_bytes(
        make_zip(members | {"xl/worksheets/sheet2.xml": "<worksheet"})
    )
    result = load_workbooks(
        read_uploads(spark, str(tmp_path)), "id bigint, l3 string, rooms int"
    )
    expected = [
        (1, 8000000001, " Añil ", None),
        (4, 8000000002, None, None),
        (5, None, None, 3),
    ]
    assert collect_sorted_rows(result.rows.drop("file_id")) == expected
    assert result.unreadable.first().file_name.endswith("broken.xlsx")


@pytest.fixture
def stored_listings(spark, tmp_path):
    rows = [{"id": i, "l3": "old", "title": f"advert {i}"} for i in range(20)]
    listings_df = read_table(
        spark,
        write_tables(tmp_path / "in", listings_to_price=rows),
        "listings_to_price",
    )
    return open_listing_table(listings_df, str(tmp_path / "table"))


def make_patches_df(spark):
    rows = [
        (1, 1, "first", None, 5.0),
        (2, 1, "second", None, None),
        (3, 99, "unknown advert", None, None),
        (4, 2, None, None, None),
    ]
    return create_local_dataframe(spark, rows, SCHEMAS["listing_patches"])


def assert_patched(table):
    actual = collect_sorted_rows(
        table.read().select("id", "l3", "surface_covered", "last_patch_no", "title")
    )
    expected_updates = {1: ("second", 5, 2), 2: ("old", None, 4)}
    assert actual == [
        (i, *expected_updates.get(i, ("old", None, None)), f"advert {i}")
        for i in range(20)
    ]


def test_merge_patches_is_idempotent_across_batches(spark, stored_listings):
    for batch_filter in ("patch_no = 1", "patch_no > 1", "patch_no = 1", "false"):
        merge_patches(stored_listings, make_patches_df(spark).filter(batch_filter))
    assert_patched(stored_listings)


def test_merge_is_atomic_when_manifest_write_is_interrupted(
    spark, stored_listings, monkeypatch
):
    def write_partial_and_raise(session, path, content):
        write_note(session, path, content[:20])
        raise InterruptedError

    with monkeypatch.context() as mp, pytest.raises(InterruptedError):
        mp.setattr("tabstat.sources.keyed_table.write_note", write_partial_and_raise)
        merge_patches(stored_listings, make_patches_df(spark))
    assert (
        stored_listings.read().filter("l3 = 'old' AND last_patch_no IS NULL").count()
        == 20
    )
    merge_patches(stored_listings, make_patches_df(spark))
    assert_patched(stored_listings)


def test_merge_writes_only_affected_keys_and_compacts_small_layers(
    spark, stored_listings
):
    table = KeyedTable(
        spark, stored_listings.folder, stored_listings.schema, "id", max_layers=3
    )
    layer_sizes = []
    for patch_no in (1, 2, 4):
        merge_patches(table, make_patches_df(spark).filter(f"patch_no = {patch_no}"))
        layer_sizes.append(table.layer_sizes())
    assert layer_sizes == [[20, 1], [20, 1, 1], [20, 2]]
    assert_patched(table)


@pytest.mark.parametrize("key_type", ["bigint", "string"])
def test_merge_prunes_files_by_key(spark, tmp_path, key_type):
    def make_counts_df(keys_df):
        return keys_df.selectExpr(f"cast(id AS {key_type}) AS id", "1L AS n")

    def merge_counts(existing_df, updates_df):
        scanned_file_counts.append(
            sum("/layer-" in path for path in existing_df.inputFiles())
        )
        return existing_df.union(updates_df).groupBy("id").sum("n").toDF("id", "n")

    table = KeyedTable(
        spark, str(tmp_path), f"id {key_type}, n bigint", "id", file_rows=40
    )
    scanned_file_counts = []
    table.create(make_counts_df(spark.range(1000)))
    assert len(table.read().inputFiles()) >= 25
    for key in (520, 520, 5000):
        table.merge(make_counts_df(spark.range(key, key + 1)), merge_counts)
    assert scanned_file_counts[:2] == [1, 2] and scanned_file_counts[2] <= 1
    assert {int(key): n for key, n in table.read().collect()} == dict.fromkeys(
        [*range(1000), 5000], 1
    ) | {520: 3}
