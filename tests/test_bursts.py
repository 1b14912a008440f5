"""Every person's own delivery reads back as that person's rows and document."""

from __future__ import annotations

import csv
import io

from pyspark.sql import functions as F

from payweave.plans import params
from payweave.plans.extract import FLAT_FIELDS, flatten_documents, person_documents_nested
from payweave.plans.extract_runs import person_bursts, person_extract_bursts_job
from payweave.sources.tables import Tables

from .frames import rows_multiset


def test_text_documents_read_back(spark, sf001, tmp_path):
    got = person_extract_bursts_job(spark, sf001, out_dir=str(tmp_path)).collect()
    docs = person_documents_nested(Tables(spark, sf001), params.AS_OF, params.LANG)
    read = []
    for r in got:
        header, *rows = csv.reader(io.StringIO(r["text_document"], newline=""))
        assert tuple(header) == FLAT_FIELDS and len(rows) == r["flat_rows"]
        assert {row[header.index("Person_Id")] for row in rows} == {str(r["person_id"])}
        read += rows
    expected = [[v or "" for v in row] for row in flatten_documents(docs).select(*FLAT_FIELDS).collect()]
    assert rows_multiset(read) == rows_multiset(expected) and len(got) == docs.count()
    assert all(f.name.endswith((".gz", ".crc", "_SUCCESS")) for f in tmp_path.glob("text/**/*") if f.is_file())
    assert list(tmp_path.glob("text/*/*/*.gz")) and list(tmp_path.glob("xml/*/*/*.gz"))


def test_awkward_text_survives(spark, sf001):
    docs = person_documents_nested(Tables(spark, sf001), params.AS_OF, params.LANG).limit(1)
    name = ' O"Neill, Zoë\nÅ '  # made-up name
    docs = docs.withColumn("Person_Details", F.col("Person_Details").withField("Last_Name", F.lit(name)))
    row = person_bursts(docs).first()
    header, *rows = csv.reader(io.StringIO(row["text_document"], newline=""))
    assert {r[header.index("Last_Name")] for r in rows} == {name}
    back = spark.createDataFrame([(row["xml_document"],)], "x string").select(F.from_xml(
        "x", "Person_Details struct<Last_Name string, Person_Id bigint>", {"ignoreSurroundingSpaces": "false"}).alias("d"))
    assert tuple(back.select("d.Person_Details.*").first()) == (name, row["person_id"])
