"""Check ingestion of the shared upload files against row counts computed independently of the loaders."""

import csv
import io
import zipfile

from tabstat.plans.pricing import intake

TABLES = "sf0.01"  # NOTE: the input_dir fixture looks up "TABLES", so it does not pick up this value.
JOBS = [intake.listing_archive_ingest, intake.listing_workbook_ingest]


def test_every_upload_is_ingested_or_reported_as_unreadable(runs):
    expected_counts, corrupt_ids = {}, set()
    for file_id, file_name, content in runs.sql(
        "SELECT * FROM listing_files"
    ).itertuples(index=False):
        if not zipfile.is_zipfile(io.BytesIO(content)):
            corrupt_ids.add(file_id)
            continue
        archive = zipfile.ZipFile(io.BytesIO(content))
        texts = [archive.read(member).decode() for member in archive.namelist()]
        if file_name.endswith(".zip"):
            expected_counts[file_id] = (
                len(list(csv.reader(io.StringIO(texts[0], newline="")))) - 1
            )
        else:
            expected_counts[file_id] = (
                max(texts, key=lambda text: text.count("<c ")).count("<row ") - 1
            )
    actual_counts, reported_ids = {}, set()
    for job in JOBS:
        actual_counts |= runs.result(job).groupby("file_id").row_no.nunique().to_dict()
        reported_ids |= set(runs.written(job, "unreadable_files").file_id)
    assert actual_counts == {
        file_id: count for file_id, count in expected_counts.items() if count
    }
    assert reported_ids == corrupt_ids
