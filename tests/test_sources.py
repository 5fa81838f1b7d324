"""Round trips through the CSV, JSON and workbook sources and the catalog
sinks, on rows the tests build (odd rows included)."""

import io
import os
import threading
import uuid
import zipfile
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from ledgerline.session import new_work_dir
from ledgerline.sources import catalog

ROWS = [
    ("00501", 'say "hi", friend', "line\nbreak", "José; 東京"),
    ("2", None, "", "  padded  "),
    ("3", "a,b", "x", None),
]


def text_frame(spark):
    return spark.createDataFrame(ROWS, "id string, a string, b string, c string")


def _xlsx(rows_xml: str, shared: list[str]) -> bytes:
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    sst = "".join(f"<si><t>{s}</t></si>" for s in shared)
    parts = {
        "[Content_Types].xml": '<?xml version="1.0"?><Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types"/>',
        "xl/workbook.xml": f'<?xml version="1.0"?><workbook {ns} xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">'
        '<sheets><sheet name="Second" sheetId="2" r:id="rId7"/><sheet name="Other" sheetId="1" r:id="rId1"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": '<?xml version="1.0"?><Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
        '<Relationship Id="rId1" Target="worksheets/sheet1.xml" Type="x"/><Relationship Id="rId7" Target="/xl/worksheets/sheet9.xml" Type="x"/></Relationships>',
        "xl/worksheets/sheet9.xml": f'<?xml version="1.0"?><worksheet {ns}><sheetData>{rows_xml}</sheetData></worksheet>',
        "xl/worksheets/sheet1.xml": f'<?xml version="1.0"?><worksheet {ns}><sheetData><row r="1"><c r="A1" t="inlineStr"><is><t>wrong</t></is></c></row></sheetData></worksheet>',
        "xl/sharedStrings.xml": f'<?xml version="1.0"?><sst {ns}>{sst}</sst>',
    }
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        for name, body in parts.items():
            zf.writestr(name, body)
    return buf.getvalue()


def test_catalog_overwrite_append_and_names(spark):
    where = new_work_dir(spark, "catalog")
    db = "Db2024_" + uuid.uuid4().hex[:6]
    catalog.create_database(spark, db, f"{where}/db")
    df = spark.range(10).withColumn("v", F.col("id") * 2)
    catalog.save_table(df, db, "T1")
    catalog.save_table(df, db, "T1")
    assert catalog.read_catalog_table(spark, db, "T1").count() == 10
    catalog.save_table(catalog.read_catalog_table(spark, db, "T1"), db, "T1")
    assert catalog.read_catalog_table(spark, db, "T1").count() == 10
    catalog.append_table(df, db, "Log")
    catalog.append_table(df.select("v", "id"), db, "Log")
    log = catalog.read_catalog_table(spark, db, "Log")
    assert log.count() == 20 and log.columns == ["id", "v"]
    assert log.where("v = id * 2").count() == 20
    with pytest.raises(Exception):
        catalog.append_table(df.withColumn("extra", F.lit(1)), db, "Log")
    with pytest.raises(Exception):
        catalog.read_catalog_table(spark, db, "missing").count()
    catalog.save_table(df, db, "Ext", location=f"{where}/external")
    external = catalog.read_catalog_table(spark, db, "Ext")
    assert external.count() == 10 and all(f"{where}/external/" in file for file in external.inputFiles())


def test_readers_see_one_whole_version_during_replacements(spark):
    db, place = f"db_{uuid.uuid4().hex[:6]}", new_work_dir(spark, "versions")
    catalog.create_database(spark, db, f"{place}/db")
    for location in (None, f"{place}/external"):
        name = "managed" if location is None else "external"
        catalog.save_table(spark.range(100).withColumn("version", F.lit(0)), db, name, location)
        seen, stop = [], threading.Event()

        def read():
            while not stop.is_set():
                seen.append(tuple(catalog.read_catalog_table(spark, db, name).agg(F.count("*"), F.min("version"), F.max("version")).first()))

        with ThreadPoolExecutor(1) as pool:
            reader = pool.submit(read)
            for version in range(1, 11):
                catalog.save_table(spark.range(100).withColumn("version", F.lit(version)), db, name, location)
            stop.set()
            reader.result()
        assert seen and all(count == 100 and least == most for count, least, most in seen)
        assert catalog.read_catalog_table(spark, db, name).first().version == 10
        # Another set of columns, and old rows that nobody can see any more.
        catalog.save_table(spark.range(3), db, name, location)
        assert catalog.read_catalog_table(spark, db, name).columns == ["id"]
        catalog.forget_versions(spark, db, name, location)
        kept = [spark.table(catalog.table_name(db, catalog.version_name(name, n))).count() for n in range(catalog.VERSIONS)]
        assert sorted(kept) == [0, 0, 3] and catalog.read_catalog_table(spark, db, name).count() == 3
