"""Mail and drive record jobs against independently written SQL, plus tree edge cases."""

from __future__ import annotations

import base64
import datetime as dt

import pytest
from pyspark.sql import functions as F

from adpulse.functions.codec import decode_base64, numbered_name, share_key, versioned_name
from adpulse.operators.records import flatten_records, record_fields
from adpulse.plans import mail


def test_codecs(spark):
    link = "https://files.example.com/personal/a b/Shared/53?x=1&y=ü"
    want = "u!" + base64.b64encode(link.encode()).decode().rstrip("=").replace("/", "_").replace("+", "-")
    df = spark.createDataFrame([(link, "export.final.csv", "2024-01-03T18:22:27Z", "aGVs\nbG8=")],
                               "u string, n string, m string, b string")
    r = df.select(share_key("u").alias("k"), versioned_name(F.col("n"), F.col("m")).alias("v"),
                  numbered_name(F.lit("report.final.v2.csv"), F.lit(1)).alias("r"),
                  numbered_name(F.lit("noext"), F.lit(2)).alias("e"),
                  decode_base64("b").alias("d"), decode_base64(F.lit("aGVsbG8")).alias("bad")).collect()[0]
    assert r.k == want and r.v == "export.final_2024-01-03T182227Z.csv"
    assert (r.r, r.e, bytes(r.d), r.bad) == ("report.final.v2_1.csv", "noext_2", b"hello", None)


def test_flatten_rejects_collisions(spark):
    df = spark.createDataFrame([((1,), 2)], "a struct<b:int>, a_b int")
    with pytest.raises(ValueError):
        flatten_records(df)


def test_search_bounds_inclusive(spark):
    # Messages and sender address made up for the test.
    rows = [(1, "report", "2024-03-15T00:00:00Z"), (2, "Report", "2024-03-15T00:00:01Z"),
            (3, None, "2024-02-01T00:00:00Z")]
    df = (spark.createDataFrame(rows, "message_id long, subject string, received_at string")
          .withColumn("has_attachments", F.lit(True))
          .withColumn("sender", F.struct(F.struct(F.lit("x@agency.example").alias("address")).alias("email_address")))
          .withColumn("body", F.struct(F.lit("").alias("content"))))
    q = mail.MessageQuery(sender=("AGENCY",), subject=("report",), has_attachment=True,
                          min_ts=dt.date(2024, 1, 1), max_ts=dt.datetime(2024, 3, 15))
    assert [r.message_id for r in mail.search_messages(df, q).collect()] == [1]


def test_timestamps_ignore_session_zone(spark):
    from adpulse.functions.dates import parse_utc_timestamp
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        # 02:30 on 2024-03-10 does not exist on New York clocks; the UTC text must survive.
        df = spark.createDataFrame([("2024-03-10T02:30:00Z",), ("bad",), (None,)], "s string")
        got = [r.t for r in df.select(parse_utc_timestamp("s").alias("t")).collect()]
        assert got == [dt.datetime(2024, 3, 10, 2, 30), None, None]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_fields_of_records_with_unknown_structure(spark):
    """The records are made up for the test."""
    texts = ['{"a":{"b":{"c":"x\\n\\"y\\""}},"n":12345678901234567890123,"e":"","f":{},"g":null,"h":[1,{"k":2}],"t":true}',
             "no json", None, "{}", '{"a":{"b":7}}']
    rows = record_fields(spark.createDataFrame(list(enumerate(texts)), "id int, record string"), "id", "record").collect()
    assert {(r.id, r.path, r.value) for r in rows} == {
        (0, "a_b_c", 'x\n"y"'), (0, "n", "12345678901234567890123"), (0, "e", ""), (0, "h", '[1,{"k":2}]'), (0, "t", "true"),
        (1, None, "no json"), (4, "a_b", "7")}


def test_flattened_records_as_text(spark):
    df = spark.sql("SELECT named_struct('a', 1.50D, 'b', array(1, 2)) AS s, CAST(NULL AS INT) AS n")
    assert flatten_records(df, as_strings=True).first().asDict() == {"s_a": "1.5", "s_b": "[1,2]", "n": None}
