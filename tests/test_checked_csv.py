"""Loading CSV deliveries with bad records. All files are made up for the tests."""

import base64
import datetime as dt
import os

from pyspark.sql import types as T

from adpulse.plans.spend_reports import load_reports, mailed_spend_reports
from adpulse.sources.checked_csv import read_csv_checked

FACTS = T.StructType().add("day", "date").add("name", "string").add("clicks", "long").add("spend", "double").add("at", "timestamp_ntz")


def test_bad_records_are_set_aside_and_the_rest_is_loaded(spark, scratch):
    at = "2024-02-01 10:00:00.000000"
    good = [f'1/2/2024,"a, ""b""",3,1.5,{at}', f"2/2/2024,,,NaN,{at}", '3/2/2024,"",4,-Infinity,']
    bad = [f"2024-02-01,x,3,1.5,{at}", "1/2/2024,x,3", f"1/2/2024,x,3.5,1,{at}", f"1/2/2024,x,3,1.5d,{at}", f"31/2/2024,x,3,1,{at}", f"1/2/2024,x,3,1,{at},6"]
    with open(os.path.join(scratch, "a.csv"), "w") as f:
        f.write("\n".join(["day,name,clicks,spend,at", good[0], *bad[:3], good[1], *bad[3:], good[2]]) + "\n")
    rows, rejected = read_csv_checked(spark, scratch, FACTS)
    found = sorted(map(tuple, rows.collect()))
    assert rows.count() == 3 and [r[:3] for r in found] == [
        (dt.date(2024, 2, 1), 'a, "b"', 3), (dt.date(2024, 2, 2), None, None), (dt.date(2024, 2, 3), "", 4)]
    assert rows.schema == FACTS and found[0][4] == dt.datetime(2024, 2, 1, 10)
    reasons = sorted(r.reason for r in rejected.collect())
    assert reasons == ["clicks is not a bigint", "day is not a date", "day is not a date", "spend is not a double",
                       "wrong number of fields", "wrong number of fields"]
    assert rejected.where("file like '%a.csv' and record like '%2024%'").count() == 6


def attached(spark, files):
    code = lambda x: x if x is None or isinstance(x, str) else base64.b64encode(x).decode()
    return spark.createDataFrame([(i, i % 2, name, code(x)) for i, (name, x) in enumerate(files)],
                                 "attachment_id long, message_id long, name string, content_bytes string")


def test_reports_keep_what_is_readable(spark):
    head = b"day,country,spend\n"
    files = [("a.CSV", head + b'2024-01-02,FR,1.5\n\n2024-13-02,FR,1\n"2024-01-03","",2e2\r\nx\n2024-01-04,"D\nE",inf\n2024-01-05,"D\nE",3'),
             ("b.csv", None), ("c.csv", "no base64!"), ("d.csv", b"\xff\xfe"), ("e.csv", b"day,spend\n2024-01-02,1\n"), ("f.txt", head + b"2024-01-02,FR,1\n"),
             ("a.CSV", head), ("g.csv", b"")]
    messages = spark.createDataFrame([(0, "2024-01-09T08:00:00Z")], "message_id long, received_at string")
    loaded, quarantine = load_reports(attached(spark, files), messages)
    received = dt.datetime(2024, 1, 9, 8)
    assert sorted(map(tuple, loaded.collect())) == [
        (0, 0, received, 1, dt.date(2024, 1, 2), "FR", 1.5), (0, 0, received, 3, dt.date(2024, 1, 3), None, 200.0),
        (0, 0, received, 6, dt.date(2024, 1, 5), "D\nE", 3.0)]
    assert sorted((r.attachment_id, r.line_no or 0, r.reason) for r in quarantine.collect()) == [
        (0, 2, "day is not a date"), (0, 4, "wrong number of fields"), (0, 5, "spend is not a finite number"), (1, 0, "no content"),
        (2, 0, "not base64"), (3, 0, "not UTF-8"), (4, 0, "another header"), (7, 0, "another header")]


def test_reports_of_a_folder(spark, odd):
    rows = mailed_spend_reports(spark, odd)
    assert rows.count() > 0 and rows.select("attachment_id", "line_no").distinct().count() == rows.count()
