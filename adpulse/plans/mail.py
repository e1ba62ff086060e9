"""Mail records as tables: folder-tree walks, message search, newest messages,
attachment matching, unique naming, decoding and harvesting, and the message
table with matching messages moved or purged.

All selections are row predicates or joins on ids; the newest-N choice is a
global top-N (``TakeOrderedAndProject``), not a per-folder one.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from adpulse.functions.codec import decode_base64, numbered_name
from adpulse.functions.dates import parse_utc_timestamp
from adpulse.operators.ranking import number_rows
from adpulse.operators.tree import resolve_ancestry
from adpulse.session import new_run_dir
from adpulse.sources.files import write_binary_files
from adpulse.sources.tables import read_table


@dataclass(frozen=True)
class MessageQuery:
    """Keywords must all occur in their field (ignoring case); bounds are inclusive."""

    sender: tuple[str, ...] = ()
    subject: tuple[str, ...] = ()
    body: tuple[str, ...] = ()
    has_attachment: bool = False
    min_ts: dt.datetime | dt.date | None = None
    max_ts: dt.datetime | dt.date | None = None
    attachment_name: tuple[str, ...] = field(default=())


# The example search of the registered jobs: agency report mails with attachments.
REPORT_QUERY = MessageQuery(sender=("agency",), subject=("report",), has_attachment=True,
                            min_ts=dt.datetime(2024, 1, 15), max_ts=dt.datetime(2024, 3, 15),
                            attachment_name=("report", ".csv"))
NEWEST = 5
INBOX = "Inbox"
ARCHIVE = "Archive"


def _as_ts(v) -> Column:
    """A timestamp-without-zone literal; a date-only bound means midnight."""
    ts = v if isinstance(v, dt.datetime) else dt.datetime.combine(v, dt.time())
    return F.lit(ts.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def _all_contain(field_col: Column, words) -> Column:
    cond = F.lit(True)
    for w in words:
        cond = cond & F.lower(field_col).contains(w.lower())
    return cond


def search_predicate(q: MessageQuery) -> Column:
    """True for a message the query selects; a null field fails any keyword."""
    cond = (_all_contain(F.col("sender.email_address.address"), q.sender)
            & _all_contain(F.col("subject"), q.subject)
            & _all_contain(F.col("body.content"), q.body))
    if q.has_attachment:
        cond = cond & (F.col("has_attachments") == F.lit(True))
    ts = parse_utc_timestamp("received_at")
    if q.min_ts is not None:
        cond = cond & (ts >= _as_ts(q.min_ts))
    if q.max_ts is not None:
        cond = cond & (ts <= _as_ts(q.max_ts))
    return F.coalesce(cond, F.lit(False))


def search_messages(messages: DataFrame, q: MessageQuery) -> DataFrame:
    """Messages the query selects."""
    return messages.filter(search_predicate(q))


def latest(selected: DataFrame, n: int | None = NEWEST) -> DataFrame:
    """The newest ``n`` messages (ties by smaller id) ranked 1..n; all of them when n is None.

    The choice is a distributed top-N: each task keeps its best n, and only
    those candidates meet in the final ranking.
    """
    order = [parse_utc_timestamp("received_at").desc_nulls_last(), F.col("message_id").asc()]
    if n is None:
        return number_rows(selected, [], order, out="rank").withColumn("rank", F.col("rank").cast("int"))
    top = selected.orderBy(*order).limit(n)
    # The window runs over at most n rows.
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def matching_attachments(attachments: DataFrame, messages: DataFrame, words) -> DataFrame:
    """Attachments of the given messages whose name holds every word (case-sensitive)."""
    cond = F.lit(True)
    for w in words:
        cond = cond & F.col("name").contains(w)
    return attachments.filter(cond).join(messages.select("message_id"), on="message_id", how="left_semi")


def unique_names(attachments: DataFrame, scope: list[str], order: list, out: str = "file_name") -> DataFrame:
    """Number repeated names within ``scope``: the first keeps its name, the k-th repeat gets ``_k``."""
    numbered = number_rows(attachments, [*scope, "name"], order, out="_rn")
    return numbered.withColumn(out, numbered_name(F.col("name"), F.col("_rn") - 1)).drop("_rn")


def folder_walk(folders: DataFrame, root_name: str = INBOX) -> DataFrame:
    """Roots named ``root_name`` and all their descendants, with depth and path."""
    tree = resolve_ancestry(folders, "folder_id", "parent_id", "display_name")
    roots = folders.filter(F.col("parent_id").isNull() & (F.col("display_name") == root_name)).select(
        F.col("folder_id").alias("root_id"))
    walked = tree.join(roots, on="root_id", how="left_semi")
    return (walked.join(folders.select("folder_id", "display_name", "total_item_count"),
                        walked["id"] == F.col("folder_id"))
            .select("folder_id", "root_id", "depth", F.array_join("path", "/").alias("path"),
                    "display_name", "total_item_count"))


def move_to_folder(messages: DataFrame, predicate: Column, target_folder: DataFrame) -> DataFrame:
    """Every message once, with ``folder_id`` replaced by the one-row target for matches."""
    tgt = F.broadcast(target_folder.select(F.col("folder_id").alias("_target")).withColumn("_k", F.lit(0)))
    out = messages.withColumn("_k", F.lit(0)).join(tgt, on="_k", how="left").drop("_k")
    moved = F.when(predicate & F.col("_target").isNotNull(), F.col("_target")).otherwise(F.col("folder_id"))
    return out.withColumn("folder_id", moved).drop("_target").select(*messages.columns)


# --------------------------------------------------------------------------
# Jobs over a folder of raw tables
# --------------------------------------------------------------------------

def _messages(spark, root):
    return read_table(spark, root, "mail_messages")


def mail_folder_walk(spark: SparkSession, root: str) -> DataFrame:
    """Inbox roots and all their descendants that hold mail, with depth and path."""
    walk = folder_walk(read_table(spark, root, "mail_folders"))
    return walk.filter(F.col("total_item_count") > 0)


def message_search(spark: SparkSession, root: str) -> DataFrame:
    """Agency report messages with attachments received in the example time range."""
    return search_messages(_messages(spark, root), REPORT_QUERY)


def latest_messages(spark: SparkSession, root: str) -> DataFrame:
    """The five newest messages the example search selects, across all folders."""
    top = latest(search_messages(_messages(spark, root), REPORT_QUERY), NEWEST)
    return top.select("rank", "message_id", "folder_id", "subject", "received_at")


def attachment_matches(spark: SparkSession, root: str) -> DataFrame:
    """Report CSV attachments of the messages the example search selects."""
    selected = search_messages(_messages(spark, root), REPORT_QUERY)
    found = matching_attachments(read_table(spark, root, "mail_attachments"), selected,
                                 REPORT_QUERY.attachment_name)
    return found.select("attachment_id", "message_id", "name", "content_type", "size")


def attachment_unique_names(spark: SparkSession, root: str) -> DataFrame:
    """Every attachment with a file name unique within its folder."""
    msgs = _messages(spark, root).select("message_id", "folder_id",
                                         parse_utc_timestamp("received_at").alias("_ts"))
    att = read_table(spark, root, "mail_attachments").join(msgs, on="message_id", how="inner")
    named = unique_names(att, ["folder_id"], [F.col("_ts").desc_nulls_last(), F.col("attachment_id").asc()])
    return named.select("attachment_id", "folder_id", "name", "file_name")


def attachment_decode(spark: SparkSession, root: str) -> DataFrame:
    """Every attachment's decoded bytes, their length and whether it matches the declared size."""
    att = read_table(spark, root, "mail_attachments")
    content = decode_base64("content_bytes")
    n = F.length(content).cast("long")
    return att.select("attachment_id", "message_id", content.alias("content"), n.alias("n_bytes"),
                      F.when(n.isNotNull(), n == F.col("size")).alias("size_ok"))


def harvest(folders: DataFrame, messages: DataFrame, attachments: DataFrame, q: MessageQuery,
            newest: int = NEWEST, root_name: str = INBOX) -> DataFrame:
    """Decoded, uniquely named attachments of the newest matching messages in the folder trees."""
    walk = folder_walk(folders, root_name).filter(F.col("total_item_count") > 0)
    in_tree = messages.join(walk.select("folder_id"), on="folder_id", how="left_semi")
    top = latest(search_messages(in_tree, q), newest)
    found = matching_attachments(attachments, top, q.attachment_name)
    found = found.join(top.select("message_id", parse_utc_timestamp("received_at").alias("_ts")),
                       on="message_id")
    named = unique_names(found, [], [F.col("_ts").desc_nulls_last(), F.col("attachment_id").asc()])
    return named.select("message_id", "attachment_id", "file_name",
                        decode_base64("content_bytes").alias("content"))


def harvest_attachments(spark: SparkSession, root: str) -> DataFrame:
    """Harvest the report attachments and write each file's bytes under a run folder."""
    out = harvest(read_table(spark, root, "mail_folders"), _messages(spark, root),
                  read_table(spark, root, "mail_attachments"), REPORT_QUERY)
    run = new_run_dir(spark, "harvest_attachments")
    table = f"{run}/attachments"
    out.write.parquet(table)
    stored = spark.read.parquet(table)
    # A numbered name can equal another attachment's own name, so the id leads each stored name.
    files = stored.select(F.concat_ws("_", F.col("attachment_id").cast("string"), "file_name").alias("stored_name"), "content")
    write_binary_files(files, f"{run}/files", "stored_name", "content").write.format("noop").mode(
        "overwrite").save()
    return stored


def _archive(spark: SparkSession, root: str) -> DataFrame:
    folders = read_table(spark, root, "mail_folders")
    return (folders.filter(F.col("parent_id").isNull() & (F.col("display_name") == ARCHIVE))
            .agg(F.min("folder_id").alias("folder_id")))


def move_matching_messages(spark: SparkSession, root: str) -> DataFrame:
    """The message table with the searched messages moved to the Archive folder."""
    return move_to_folder(_messages(spark, root), search_predicate(REPORT_QUERY), _archive(spark, root))


def purge_matching_messages(spark: SparkSession, root: str) -> DataFrame:
    """The message table without the searched messages."""
    msgs = _messages(spark, root)
    return msgs.filter(~search_predicate(REPORT_QUERY))


# --------------------------------------------------------------------------
# Reference SQL (DuckDB dialect)
# --------------------------------------------------------------------------

_TS = "try_strptime(received_at, '%Y-%m-%dT%H:%M:%SZ')"
_PRED = (f"coalesce(contains(lower(sender.email_address.address), 'agency') AND contains(lower(subject), 'report') "
         f"AND has_attachments AND {_TS} >= TIMESTAMP '2024-01-15 00:00:00' "
         f"AND {_TS} <= TIMESTAMP '2024-03-15 00:00:00', false)")
_B64 = ("CASE WHEN regexp_full_match(replace(replace(content_bytes, chr(13), ''), chr(10), ''), "
        "'([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?') "
        "THEN from_base64(replace(replace(content_bytes, chr(13), ''), chr(10), '')) END")


def _numbered_sql(name: str, k: str) -> str:
    return (f"CASE WHEN {k} = 0 THEN {name} WHEN strpos({name}, '.') > 0 THEN "
            f"regexp_extract({name}, '^(.*)\\.[^.]*$', 1, 's') || '_' || CAST({k} AS VARCHAR) || '.' || "
            f"regexp_extract({name}, '\\.([^.]*)$', 1) ELSE {name} || '_' || CAST({k} AS VARCHAR) END")


MESSAGE_SEARCH_SQL = f"SELECT * FROM mail_messages WHERE {_PRED}"

LATEST_MESSAGES_SQL = f"""
SELECT CAST(rn AS INTEGER) AS rank, message_id, folder_id, subject, received_at FROM (
  SELECT *, row_number() OVER (ORDER BY {_TS} DESC NULLS LAST, message_id) AS rn
  FROM mail_messages WHERE {_PRED})
WHERE rn <= 5
"""

ATTACHMENT_MATCHES_SQL = f"""
SELECT attachment_id, message_id, name, content_type, size FROM mail_attachments
WHERE contains(name, 'report') AND contains(name, '.csv')
  AND message_id IN (SELECT message_id FROM mail_messages WHERE {_PRED})
"""

ATTACHMENT_UNIQUE_NAMES_SQL = f"""
SELECT attachment_id, folder_id, name, {_numbered_sql('name', 'k')} AS file_name FROM (
  SELECT a.attachment_id, m.folder_id, a.name,
    row_number() OVER (PARTITION BY m.folder_id, a.name ORDER BY {_TS.replace('received_at', 'm.received_at')} DESC NULLS LAST, a.attachment_id) - 1 AS k
  FROM mail_attachments a JOIN mail_messages m ON a.message_id = m.message_id)
"""

ATTACHMENT_DECODE_SQL = f"""
SELECT attachment_id, message_id, {_B64} AS content, CAST(octet_length({_B64}) AS BIGINT) AS n_bytes,
  CASE WHEN {_B64} IS NULL THEN NULL ELSE octet_length({_B64}) = size END AS size_ok
FROM mail_attachments
"""

_WALK = """
walk(folder_id, root_id, depth, names) AS (
  SELECT folder_id, folder_id, 0, [display_name] FROM mail_folders
  WHERE parent_id IS NULL AND display_name = 'Inbox'
  UNION ALL
  SELECT f.folder_id, w.root_id, w.depth + 1, list_append(w.names, f.display_name)
  FROM mail_folders f JOIN walk w ON f.parent_id = w.folder_id
  WHERE w.depth < 100000)"""

MAIL_FOLDER_WALK_SQL = f"""
WITH RECURSIVE {_WALK}
SELECT w.folder_id, w.root_id, CAST(w.depth AS INTEGER) AS depth, array_to_string(w.names, '/') AS path,
  f.display_name, f.total_item_count
FROM walk w JOIN mail_folders f USING (folder_id) WHERE f.total_item_count > 0
"""

HARVEST_ATTACHMENTS_SQL = f"""
WITH RECURSIVE {_WALK},
top AS (
  SELECT message_id, {_TS} AS ts FROM mail_messages
  WHERE {_PRED} AND folder_id IN (SELECT w.folder_id FROM walk w JOIN mail_folders f USING (folder_id)
                                  WHERE f.total_item_count > 0)
  ORDER BY ts DESC NULLS LAST, message_id LIMIT 5),
att AS (
  SELECT a.*, t.ts, row_number() OVER (PARTITION BY a.name ORDER BY t.ts DESC NULLS LAST, a.attachment_id) - 1 AS k
  FROM mail_attachments a JOIN top t USING (message_id)
  WHERE contains(a.name, 'report') AND contains(a.name, '.csv'))
SELECT message_id, attachment_id, {_numbered_sql('name', 'k')} AS file_name, {_B64} AS content FROM att
"""

MOVE_MATCHING_MESSAGES_SQL = f"""
SELECT message_id,
  CASE WHEN {_PRED} AND (SELECT min(folder_id) FROM mail_folders WHERE parent_id IS NULL AND display_name = 'Archive') IS NOT NULL
       THEN (SELECT min(folder_id) FROM mail_folders WHERE parent_id IS NULL AND display_name = 'Archive')
       ELSE folder_id END AS folder_id,
  subject, received_at, has_attachments, is_read, sender, body
FROM mail_messages
"""

PURGE_MATCHING_MESSAGES_SQL = f"SELECT * FROM mail_messages WHERE NOT {_PRED}"


# Jobs of this module that take (spark, folder), for the command line.
JOBS = (
    "mail_folder_walk",
    "message_search",
    "latest_messages",
    "attachment_matches",
    "attachment_unique_names",
    "attachment_decode",
    "harvest_attachments",
    "move_matching_messages",
    "purge_matching_messages",
)
