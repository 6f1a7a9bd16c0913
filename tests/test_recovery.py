"""Broken input members, interrupted ingests and export targets given as URIs."""

from __future__ import annotations

import io
import zipfile

import pytest

from skillstat import fs
from skillstat.plans import eoi
from skillstat.sources.archives import NERO_COLUMNS, read_archive_rows
from skillstat.storage import file_system


@pytest.mark.parametrize("lines", [10_000, 400_000])
def test_member_with_one_bad_line_gives_one_error_and_no_rows(spark, lines):
    # A made-up release whose last line has too few cells.
    text = ",".join(NERO_COLUMNS) + "\r\n" + "NSW,101,Area,123456,Cook,2024-01-01,5\r\n" * lines + "NSW,101\r\n"
    packed = io.BytesIO()
    with zipfile.ZipFile(packed, "w", zipfile.ZIP_DEFLATED) as archive:
        archive.writestr("release.csv", text)
    archives = spark.createDataFrame([(1, bytearray(packed.getvalue()))], "archive_id long, content binary")
    kinds = {r.row_kind: r["count"] for r in read_archive_rows(archives).where("member is not null")
             .groupBy("row_kind").count().collect()}
    assert kinds == {"error": 1, "archive": 1}


def test_reports_survive_an_interrupted_ingest(spark, tmp_path):
    from tests.conftest import data_dir
    folder = data_dir("sf0.001")
    rows = eoi.eoi_snapshot_ingest(spark, folder).count()
    # What a run that died while writing leaves behind: a newer folder without a commit.
    home = eoi.snapshot_home(spark, folder)
    eoi.clean_snapshot(spark, folder).limit(5).write.parquet(f"{home}/99999999999999999999/snapshot")
    assert eoi.clean_snapshot(spark, folder).count() == rows
    assert fs.exists(spark, eoi.latest_version(spark, home))


def test_unknown_file_systems_are_refused():
    with pytest.raises(Exception):
        file_system("nowhere://bucket/file")
    with pytest.raises(ValueError):
        file_system("relative/file")
