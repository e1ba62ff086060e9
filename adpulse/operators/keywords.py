"""Finding the entries of large keyword lists in texts.

Testing every keyword on every row costs rows times keywords. Here the texts are
cut where a keyword could begin, and the pieces are joined with the list, so the
cost of a row depends on its length but hardly on the number of keywords. The list
is a table of any size and never passes through the Spark driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.functions.text import MAX_BRANCHES, first_contained


def keyword_hits(texts: DataFrame, keywords: DataFrame) -> DataFrame:
    """Which of the ``keywords`` (keyword) occur in which of the ``texts`` (text), case-sensitive.

    Returns distinct pairs of ``text_key``, the text's MD5, and ``keyword``. The first
    characters of all keywords, as many as the shortest has, tell where in a text one
    may begin and how long it may be; each such piece is then looked up as a whole.
    Nulls and empty keywords hit nothing.
    """
    keywords = keywords.select("keyword").where("keyword != ''").distinct()
    shortest, longest = keywords.agg(F.min(F.length("keyword")), F.max(F.length("keyword"))).first()
    if shortest is None:
        return texts.select(F.md5("text").alias("text_key"), F.col("text").alias("keyword")).limit(0)
    heads = keywords.groupBy(F.substring("keyword", 1, shortest).alias("head")).agg(F.collect_set(F.length("keyword")).alias("lengths"))
    texts = texts.select("text").where(F.length("text") >= shortest).distinct()
    places = F.explode(F.sequence(F.lit(1), F.length("text") - (shortest - 1)))
    # Only as much of the text as a keyword can cover goes along, so long texts are not copied for each place.
    rest = texts.select(F.md5("text").alias("text_key"), "text", places.alias("at")).select(
        "text_key", F.substr("text", F.col("at"), F.lit(longest)).alias("rest"))
    begun = rest.withColumn("head", F.substring("rest", 1, shortest)).join(heads, "head")
    pieces = begun.select("text_key", "rest", F.explode("lengths").alias("n")).where("n <= length(rest)")
    found = pieces.select("text_key", F.substr("rest", F.lit(1), F.col("n")).alias("keyword")).distinct()
    return found.join(keywords, "keyword").select("text_key", "keyword")


def tag_by_keywords(df: DataFrame, col: str, rules: DataFrame, out: str, default: str | None = "") -> DataFrame:
    """Add the label of the first rule (priority, match_text, label) whose text occurs in ``col``, else ``default``.

    The smallest priority wins, then the smallest text; null priorities come last. An empty text occurs in every value but null.
    """
    texts = df.select(F.col(col).alias("text")).where("text is not null").distinct()
    rules = rules.where("match_text is not null").select("match_text", "label", F.struct(
        F.col("priority").isNull().alias("none"), "priority", "match_text").alias("order"))
    first = rules.groupBy("match_text").agg(F.min_by("label", "order").alias("label"), F.min("order").alias("order"))
    hits = keyword_hits(texts, first.select(F.col("match_text").alias("keyword")))
    if not first.where("match_text = ''").isEmpty():
        hits = hits.union(texts.select(F.md5("text"), F.lit("")))
    labels = hits.join(first, hits["keyword"] == first["match_text"]).groupBy("text_key").agg(
        F.struct(F.min_by("label", "order").alias("label")).alias("_tag"))
    tagged = df.withColumn("_key", F.md5(col)).join(labels, F.col("_key") == F.col("text_key"), "left")
    return tagged.withColumn(out, F.when(F.col("_tag").isNull(), F.lit(default)).otherwise(F.col("_tag.label"))).drop("_key", "text_key", "_tag")


def tag_by_rules(df: DataFrame, col: str, rules: list[tuple[str, str]], out: str, default: str | None = "") -> DataFrame:
    """Add the label of the first of the ordered ``rules`` (text, label) that occurs in ``col``.

    A short list becomes one expression, a long one a join, with the same labels.
    """
    if len(rules) <= MAX_BRANCHES:
        return df.withColumn(out, first_contained(col, rules, default))
    rows = [(i, match, label) for i, (match, label) in enumerate(rules)]
    return tag_by_keywords(df, col, df.sparkSession.createDataFrame(rows, "priority int, match_text string, label string"), out, default)


def longest_keyword(df: DataFrame, col: str, keywords: DataFrame, out: str) -> DataFrame:
    """Add the longest keyword that occurs in ``col``, of equally long ones the first; null where none does."""
    hits = keyword_hits(df.select(F.col(col).alias("text")), keywords)
    best = hits.groupBy("text_key").agg(F.min_by("keyword", F.struct(-F.length("keyword"), "keyword")).alias("_longest"))
    return df.withColumn("_key", F.md5(col)).join(best, F.col("_key") == F.col("text_key"), "left").withColumn(
        out, F.col("_longest")).drop("_key", "text_key", "_longest")
