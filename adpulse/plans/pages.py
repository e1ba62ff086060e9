"""Result cards and links of stored search pages, and the image manifest."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.functions.codec import decode_data_uri, is_remote_url
from adpulse.functions.text import slugify
from adpulse.operators.html import html_cards, html_links, html_records
from adpulse.session import new_run_dir
from adpulse.sources.files import write_binary_files
from adpulse.sources.report import write_report
from adpulse.sources.tables import read_table

SLUG_LENGTH = 100
OFFER = ("div", "card")
OFFER_FIELDS = {"title": ("h3", "title", None), "price": ("span", "price", None),
                "link": ("a", None, "href"), "image_alt": ("img", None, "alt")}


def manifest(cards: DataFrame) -> DataFrame:
    """File name from the title's slug, link, remote flag and inline image bytes per card."""
    file_name = F.when(F.col("title").isNotNull(),
                       F.concat(slugify(F.col("title"), SLUG_LENGTH), F.lit(".png")))
    return cards.select("page_id", "card_index", file_name.alias("file_name"), "title", "link",
                        F.coalesce(is_remote_url(F.col("image_src")), F.lit(False)).alias("remote"),
                        decode_data_uri(F.col("image_src")).alias("image"))


def _pages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "scraped_pages").select("page_id", "html")


def page_links(spark: SparkSession, root: str) -> DataFrame:
    """Every link with an href on the stored pages, with its position and text."""
    return html_links(_pages(spark, root))


def page_cards(spark: SparkSession, root: str) -> DataFrame:
    """Every result card on the stored pages: title, link and image source."""
    return html_cards(_pages(spark, root))


def page_offers(spark: SparkSession, root: str) -> DataFrame:
    """Every offer on the stored pages: title, price, link and image description."""
    return html_records(_pages(spark, root), OFFER, OFFER_FIELDS)


def title_slugs(spark: SparkSession, root: str) -> DataFrame:
    """File-safe slug of every distinct card title."""
    titles = page_cards(spark, root).select("title").filter(F.col("title").isNotNull()).distinct()
    return titles.select("title", slugify(F.col("title"), SLUG_LENGTH).alias("slug"))


def run_image_manifest(spark: SparkSession, pages: DataFrame, out_root: str) -> dict[str, str]:
    """Write the manifest (CSV with quoting) and every inline image as its own file."""
    table = manifest(html_cards(pages))
    run = f"{out_root.rstrip('/')}/_cards/{uuid.uuid4().hex}"
    stored_path = f"{run}/cards"
    table.write.parquet(stored_path)
    stored = spark.read.parquet(stored_path)
    paths = write_report({"manifest": stored.drop("image")}, out_root, prefix="image_manifest", fmt="csv")
    # Titles repeat, so files are named by card position as well as by slug.
    files = stored.filter(F.col("image").isNotNull()).select(
        F.concat_ws("_", F.col("page_id").cast("string"), F.col("card_index").cast("string"),
                    F.coalesce(F.col("file_name"), F.lit("untitled.png"))).alias("_name"), "image")
    write_binary_files(files, f"{run}/images", "_name", "image").write.format(
        "noop").mode("overwrite").save()
    paths["cards"] = stored_path
    return paths


def image_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Write the card manifest and inline images, and return the manifest rows with image bytes."""
    paths = run_image_manifest(spark, _pages(spark, root), new_run_dir(spark, "image_manifest"))
    return spark.read.parquet(paths["cards"])


# Jobs of this module that take (spark, folder), for the command line.
JOBS = (
    "page_links",
    "page_cards",
    "page_offers",
    "title_slugs",
    "image_manifest",
)
