"""CSV records held in a column, against Python's csv module on invented rows."""

import csv
import io

from pyspark.sql import functions as F

from tracklens.functions.csv_text import csv_fields, csv_records
from tracklens.schemas import OBSERVATION_HEADER
from tracklens.sources.archive import FEATURE_BUCKET, observation_typed


def test_fields_match_a_csv_reader(spark):
    rows = [["", "2024-01-05", "Art", "Song", "50"], ["x" * 200_000 + '"', "a,b", "", "line\nbreak", ""], ["", ""], ["é", '""']]
    out = io.StringIO()
    csv.writer(out, lineterminator="\r\n").writerows(rows)
    body = spark.createDataFrame([(out.getvalue(),)], "body string").select(F.explode(csv_records(F.col("body"))).alias("r"))
    got = [[field or "" for field in row.f] for row in body.select(csv_fields(F.col("r")).alias("f")).collect()]
    assert got == rows


def test_inexact_headers_are_set_aside_once(spark):
    line = "u,2024-01-01" + ",1" * (OBSERVATION_HEADER.count(",") - 1)
    bodies = {"good": OBSERVATION_HEADER, "extra": OBSERVATION_HEADER + ",", "blank": "\n" + OBSERVATION_HEADER}
    objects = spark.createDataFrame(
        [(f"20240101_audiofeatures_{name}.csv", FEATURE_BUCKET, f"{head}\n{line}\n") for name, head in bodies.items()],
        "object_key string, bucket string, body string",
    )
    used = {row.object_key for row in observation_typed(objects).collect()}
    aside = {row.object_key for row in observation_typed(objects, quarantine=True).collect()}
    assert len(used) == 1 and len(aside) == 2 and not used & aside
