"""Encodings of payloads, links and file names as native column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from adpulse.functions.numeric import col_of

_B64_STRICT = r"^([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?$"


def decode_base64(c) -> Column:
    """Bytes of standard (padded) base64 text, line breaks ignored; null when invalid or null."""
    text = F.regexp_replace(col_of(c), r"[\r\n]", "")
    return F.when(text.rlike(_B64_STRICT), F.try_to_binary(text, F.lit("base64")))


def decode_data_uri(c) -> Column:
    """Bytes of a ``data:`` URI's base64 payload (after the first comma); null otherwise."""
    s = col_of(c)
    payload = F.substr(s, F.instr(s, ",") + F.lit(1))
    return F.when(s.startswith("data:") & (F.instr(s, ",") > 0), decode_base64(payload))


def is_remote_url(c) -> Column:
    s = col_of(c)
    return s.startswith("http://") | s.startswith("https://")


def share_key(url) -> Column:
    """``u!`` + unpadded URL-safe base64 of the link's UTF-8 bytes, on one line."""
    b64 = F.regexp_replace(F.base64(F.encode(col_of(url), "UTF-8")), r"[\r\n]", "")
    return F.concat(F.lit("u!"), F.translate(F.regexp_replace(b64, "=+$", ""), "/+", "_-"))


def insert_before_extension(name, insert) -> Column:
    """``stem<insert>.ext`` splitting at the last dot, or ``name<insert>`` without a dot."""
    n, ins = col_of(name), col_of(insert)
    stem = F.regexp_extract(n, r"(?s)^(.*)\.[^.]*$", 1)
    ext = F.substring_index(n, ".", -1)
    return F.when(F.instr(n, ".") > 0, F.concat(stem, ins, F.lit("."), ext)).otherwise(F.concat(n, ins))


def numbered_name(name, k) -> Column:
    """The name itself for k = 0, else ``_k`` inserted before the last dot (appended without one)."""
    kk = col_of(k)
    return F.when(kk == 0, col_of(name)).otherwise(
        insert_before_extension(name, F.concat(F.lit("_"), kk.cast("string"))))


def versioned_name(name, modified) -> Column:
    """``<stem>_<modified without colons>.<extension>``."""
    stamp = F.regexp_replace(col_of(modified), ":", "")
    return insert_before_extension(name, F.concat(F.lit("_"), stamp))
