"""HTML extraction on small hand-built pages with awkward markup, checked row by row."""

from __future__ import annotations

import base64

from pyspark.sql import functions as F

from adpulse.operators.html import html_cards, html_links
from adpulse.plans.pages import manifest
from adpulse.plans import pages as pg

PNG = base64.b64encode(b"\x89PNG-bytes").decode()

# Pages made up for the test, with deliberately broken markup.
PAGE_1 = (
    "<html><head><script>var t='</div><h3>x</h3><a href=\"/no\">';</script>"
    "<style>a{}</style></head><body>"
    "<ul><li><A HREF='/home'>Home &amp; more</A><li><a href=/sale>Sale</ul>"
    "<div class=\"card big\"><a href=\"/p?a=1&amp;b=2\"><h3> Title &eacute; №7 </h3>"
    f"<img src=\"data:image/png;base64,{PNG}\"></a></div>"
    "<DIV CLASS='card'><h3></h3><p>text <a name=x>no href</a><a href=''>empty</a>"
    "<img alt=x><img src=''></DIV>"
    "<div class='cards'><h3>not a card</h3></div>"
    "<div class=card><IMG SRC=https://cdn.example/x.png><a href=/z>z<b>bold</b></a>"
    "<div class=card><h3>inner</h3></div></div>"
    "<div class=card><a href=/unclosed>open"
)
PAGE_2 = "<p>no links here</p>"


def _pages(spark):
    return spark.createDataFrame([(1, PAGE_1), (2, PAGE_2), (3, None)], "page_id long, html string")


def test_links(spark):
    got = [(r.page_id, r.position, r.href, r.text) for r in html_links(_pages(spark)).orderBy("page_id", "position").collect()]
    assert got == [
        (1, 1, "/home", "Home & more"), (1, 2, "/sale", "Sale"), (1, 3, "/p?a=1&b=2", "Title é №7"),
        (1, 4, "", "empty"), (1, 5, "/z", "zbold"), (1, 6, "/unclosed", "open"),
    ]


def test_cards(spark):
    got = [tuple(r) for r in html_cards(_pages(spark)).orderBy("page_id", "card_index").collect()]
    assert got == [
        (1, 1, "Title é №7", "/p?a=1&b=2", f"data:image/png;base64,{PNG}"),
        (1, 2, "", "", ""),
        (1, 3, "inner", "/z", "https://cdn.example/x.png"),
        (1, 4, "inner", None, None),
        (1, 5, None, "/unclosed", None),
    ]


def test_manifest_and_slugs(spark):
    rows = {r.card_index: r for r in manifest(html_cards(_pages(spark))).collect()}
    assert bytes(rows[1].image) == b"\x89PNG-bytes" and rows[1].remote is False
    assert rows[1].file_name == "Title_7.png"
    assert rows[3].remote is True and rows[3].image is None
    assert rows[5].file_name is None and rows[5].title is None


def test_title_slugs_job(spark, sf001):
    out = pg.title_slugs(spark, sf001)
    assert out.filter(F.col("slug").rlike("[^A-Za-z0-9_]")).count() == 0
    assert out.filter(F.length("slug") > 100).count() == 0
    cards = pg.page_cards(spark, sf001).filter("title is not null").select("title").distinct().count()
    assert out.count() == cards


def test_image_manifest_writes_files(spark, sf0001, scratch):
    from adpulse.sources.tables import read_table
    paths = pg.run_image_manifest(spark, read_table(spark, sf0001, "scraped_pages").select("page_id", "html"), scratch)
    written = spark.read.option("header", True).option("multiLine", True).csv(paths["manifest"])
    assert written.count() == spark.read.parquet(paths["cards"]).count()
