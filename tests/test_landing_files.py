"""Landing formats read as files: the XML company master and a folder of ZIP archives."""

from __future__ import annotations

import io
import zipfile
from xml.sax.saxutils import escape

from ledgerscope.sources.archives import read_archive_files, unpack_archives
from ledgerscope.sources.companies import read_company_master
from ledgerscope.tables import read


def test_company_master_xml_round_trip(spark, data_root, tmp_path):
    master = read(spark, f"{data_root}/odd", "corp_master")
    rows = [tuple(r) for r in master.select("corp_code", "corp_name", "stock_code", "modify_date").collect()]
    body = "".join(
        "<list>" + "".join(f"<{k}>{escape(v)}</{k}>" for k, v in zip(
            ["corp_code", "corp_name", "stock_code", "modify_date"], r)) + "</list>"
        for r in rows
    )
    path = tmp_path / "CORPCODE.xml"
    path.write_text(f'<?xml version="1.0" encoding="UTF-8"?><result>{body}</result>', encoding="utf-8")
    got = read_company_master(spark, str(path))
    back = [tuple(r) for r in got.select("corp_code", "corp_name", "stock_code", "modify_date").collect()]
    def norm(rs):
        return sorted((tuple(v if v != "" else None for v in r) for r in rs), key=str)

    assert norm(back) == norm(rows)
    assert all(len(r[0]) == 8 for r in back if r[0])
    assert got.filter("induty_code IS NOT NULL").count() == 0


def test_archive_folder_reads_like_the_download_table(spark, tmp_path):
    folder = tmp_path / "archives"
    folder.mkdir()
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        zf.writestr("20260101000001.xml", "<TITLE>II. 사업의 내용</TITLE><P>a</P>")
    (folder / "20260101000001.zip").write_bytes(buf.getvalue())
    (folder / "20260101000002.zip").write_bytes(b'{"status": "013"}')
    arch = read_archive_files(spark, str(folder))
    assert sorted(r["rcept_no"] for r in arch.collect()) == ["20260101000001", "20260101000002"]
    status = {r["rcept_no"]: r["status"] for r in unpack_archives(arch).collect()}
    assert status == {"20260101000001": "DONE", "20260101000002": "FAILED"}
