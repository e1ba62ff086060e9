"""Extracting elements from stored HTML pages.

Pages are parsed where they are stored: a batched Arrow stage
(``mapInArrow``) runs Python's standard ``html.parser`` over each page of a
partition and emits rows, so pages are spread over tasks and no page passes
through the Spark driver. Parsing is tolerant the way browsers' lenient parsers
are: tag and attribute names are case-insensitive, attribute values may be
quoted either way or unquoted, script and style bodies are raw text, entities
are decoded, void elements never take children, an end tag closes the
nearest open element of its name (and everything opened inside it), and an
end tag without an open element is ignored. Text of script and style bodies
does not count as element text.
"""

from __future__ import annotations

import sys
from html.parser import HTMLParser

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

VOID_TAGS = frozenset({"area", "base", "br", "col", "embed", "hr", "img", "input", "keygen", "link",
                       "meta", "param", "source", "track", "wbr", "basefont", "bgsound", "frame",
                       "spacer"})
RAW_TEXT_TAGS = frozenset({"script", "style"})

# The parser runs on executors, which need not have this package installed:
# ship this module's code with the tasks instead of importing it there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class _Node:
    __slots__ = ("tag", "attrs", "texts", "collect", "card")

    def __init__(self, tag: str, attrs: dict):
        self.tag = tag
        self.attrs = attrs
        self.texts: list[str] | None = None
        self.collect = False
        self.card = None


class _Card:
    __slots__ = ("index", "title_node", "title", "link", "image")

    def __init__(self, index: int):
        self.index = index
        self.title_node = None
        self.title = None
        self.link = None
        self.image = None


class PageScanner(HTMLParser):
    """One pass over a page collecting links (``a`` with ``href``) and cards."""

    def __init__(self, card_tag: str = "div", card_class: str = "card", title_tag: str = "h3"):
        super().__init__(convert_charrefs=True)
        self.card_tag, self.card_class, self.title_tag = card_tag, card_class, title_tag
        self.stack: list[_Node] = []
        self.collecting: list[_Node] = []
        self.open_cards: list[_Card] = []
        self.links: list[list] = []
        self.cards: list[_Card] = []

    @staticmethod
    def _attrs(pairs) -> dict:
        out = {}
        for k, v in pairs:
            out[k] = "" if v is None else v
        return out

    def handle_starttag(self, tag, attrs):
        self._start(tag, self._attrs(attrs), void=tag in VOID_TAGS)

    def handle_startendtag(self, tag, attrs):
        self._start(tag, self._attrs(attrs), void=True)

    def _start(self, tag: str, attrs: dict, void: bool):
        node = _Node(tag, attrs)
        if tag == "a" and "href" in attrs:
            node.texts = []
            node.collect = True
            self.links.append([attrs["href"], node])
            for card in self.open_cards:
                if card.link is None:
                    card.link = attrs["href"]
        if tag == "img" and "src" in attrs:
            for card in self.open_cards:
                if card.image is None:
                    card.image = attrs["src"]
        if tag == self.title_tag:
            for card in self.open_cards:
                if card.title_node is None:
                    card.title_node = node
                    node.texts = node.texts if node.texts is not None else []
                    node.collect = True
        if tag == self.card_tag and self.card_class in attrs.get("class", "").split():
            card = _Card(len(self.cards) + 1)
            self.cards.append(card)
            node.card = card
        if node.collect:
            self.collecting.append(node)
        if void:
            self._close(node)
            return
        self.stack.append(node)
        if node.card is not None:
            self.open_cards.append(node.card)

    def _close(self, node: _Node):
        if node.collect:
            self.collecting.remove(node)
            node.collect = False
        if node.card is not None and node.card in self.open_cards:
            self.open_cards.remove(node.card)

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, -1, -1):
            if self.stack[i].tag == tag:
                for node in self.stack[i:]:
                    self._close(node)
                del self.stack[i:]
                return

    def handle_data(self, data):
        if self.stack and self.stack[-1].tag in RAW_TEXT_TAGS:
            return
        for node in self.collecting:
            node.texts.append(data)

    def finish(self):
        self.close()
        for node in list(self.stack):
            self._close(node)
        self.stack.clear()
        for card in self.cards:
            if card.title_node is not None:
                card.title = "".join(card.title_node.texts).strip()


class ElementScanner(HTMLParser):
    """One pass over a page collecting every element of one tag that passes attribute tests."""

    def __init__(self, tag: str, tests: dict):
        super().__init__(convert_charrefs=True)
        self.tag, self.tests = tag.lower(), {k.lower(): v for k, v in tests.items()}
        self.stack: list[_Node] = []
        self.collecting: list[_Node] = []
        self.found: list[_Node] = []

    def _matches(self, attrs: dict) -> bool:
        for name, want in self.tests.items():
            if name not in attrs:
                return False
            if want is not True and attrs[name] != want:
                return False
        return True

    def handle_starttag(self, tag, attrs):
        self._start(tag, PageScanner._attrs(attrs), tag in VOID_TAGS)

    def handle_startendtag(self, tag, attrs):
        self._start(tag, PageScanner._attrs(attrs), True)

    def _start(self, tag, attrs, void):
        node = _Node(tag, attrs)
        if tag == self.tag and self._matches(attrs):
            node.texts, node.collect = [], True
            self.found.append(node)
            self.collecting.append(node)
        if void:
            self._close(node)
        else:
            self.stack.append(node)

    def _close(self, node):
        if node.collect:
            self.collecting.remove(node)
            node.collect = False

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, -1, -1):
            if self.stack[i].tag == tag:
                for node in self.stack[i:]:
                    self._close(node)
                del self.stack[i:]
                return

    def handle_data(self, data):
        if self.stack and self.stack[-1].tag in RAW_TEXT_TAGS:
            return
        for node in self.collecting:
            node.texts.append(data)


class RecordScanner(ElementScanner):
    """One pass over a page collecting containers and the first match of every field inside each."""

    def __init__(self, container: tuple[str, str], fields: dict):
        super().__init__(container[0], {})
        self.container_class, self.fields = container[1], fields
        self.records: list[dict] = []
        self.open_records: list[int] = []

    def _start(self, tag, attrs, void):
        node = _Node(tag, attrs)
        classes = attrs.get("class", "").split()
        for name, (want, css, attribute) in self.fields.items():
            if tag != want or (css and css not in classes) or (attribute and attribute not in attrs):
                continue
            for record in (self.records[i] for i in self.open_records):
                if name not in record:
                    record[name] = attrs[attribute] if attribute else node
                    node.collect = node.collect or not attribute
        if node.collect:
            node.texts = []
            self.collecting.append(node)
        if tag == self.tag and self.container_class in classes:
            node.card = len(self.records)
            self.records.append({})
            self.open_records.append(node.card)
        if void:
            self._close(node)
        else:
            self.stack.append(node)

    def _close(self, node):
        super()._close(node)
        if node.card is not None:
            self.open_records.remove(node.card)

    def values(self) -> list[list[str | None]]:
        """The fields of every record, in order."""
        found = [[record.get(name) for name in self.fields] for record in self.records]
        return [["".join(v.texts).strip() if isinstance(v, _Node) else v for v in row] for row in found]


def _scan(html: str | None) -> PageScanner:
    scanner = PageScanner()
    if html:
        scanner.feed(html)
    scanner.finish()
    return scanner


LINK_SCHEMA = T.StructType([T.StructField("page_id", T.LongType()), T.StructField("position", T.IntegerType()),
                            T.StructField("href", T.StringType()), T.StructField("text", T.StringType())])
CARD_SCHEMA = T.StructType([T.StructField("page_id", T.LongType()), T.StructField("card_index", T.IntegerType()),
                            T.StructField("title", T.StringType()), T.StructField("link", T.StringType()),
                            T.StructField("image_src", T.StringType())])


def _links_batches(batches):
    import pyarrow as pa

    for batch in batches:
        ids, pages = batch.column(0).to_pylist(), batch.column(1).to_pylist()
        out = {"page_id": [], "position": [], "href": [], "text": []}
        for pid, html in zip(ids, pages):
            for pos, (href, node) in enumerate(_scan(html).links, start=1):
                out["page_id"].append(pid)
                out["position"].append(pos)
                out["href"].append(href)
                out["text"].append("".join(node.texts).strip())
        yield pa.RecordBatch.from_pydict(out, schema=pa.schema([
            ("page_id", pa.int64()), ("position", pa.int32()), ("href", pa.string()), ("text", pa.string())]))


def _cards_batches(batches):
    import pyarrow as pa

    for batch in batches:
        ids, pages = batch.column(0).to_pylist(), batch.column(1).to_pylist()
        out = {"page_id": [], "card_index": [], "title": [], "link": [], "image_src": []}
        for pid, html in zip(ids, pages):
            for card in _scan(html).cards:
                out["page_id"].append(pid)
                out["card_index"].append(card.index)
                out["title"].append(card.title)
                out["link"].append(card.link)
                out["image_src"].append(card.image)
        yield pa.RecordBatch.from_pydict(out, schema=pa.schema([
            ("page_id", pa.int64()), ("card_index", pa.int32()), ("title", pa.string()),
            ("link", pa.string()), ("image_src", pa.string())]))


ELEMENT_SCHEMA = T.StructType([
    T.StructField("page_id", T.LongType()), T.StructField("position", T.IntegerType()),
    T.StructField("tag", T.StringType()), T.StructField("text", T.StringType()),
    T.StructField("attributes", T.MapType(T.StringType(), T.StringType()))])


def _element_batches(tag: str, tests: dict):
    def run(batches):
        import pyarrow as pa

        for batch in batches:
            ids, pages = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            out = {"page_id": [], "position": [], "tag": [], "text": [], "attributes": []}
            for pid, html in zip(ids, pages):
                scanner = ElementScanner(tag, tests)
                if html:
                    scanner.feed(html)
                scanner.close()
                for pos, node in enumerate(scanner.found, start=1):
                    out["page_id"].append(pid)
                    out["position"].append(pos)
                    out["tag"].append(node.tag)
                    out["text"].append("".join(node.texts).strip())
                    out["attributes"].append(list(node.attrs.items()))
            yield pa.RecordBatch.from_pydict(out, schema=pa.schema([
                ("page_id", pa.int64()), ("position", pa.int32()), ("tag", pa.string()), ("text", pa.string()),
                ("attributes", pa.map_(pa.string(), pa.string()))]))
    return run


def html_elements(pages: DataFrame, tag: str, attrs: dict | None = None, id_col: str = "page_id",
                  html_col: str = "html") -> DataFrame:
    """One row per ``tag`` element passing the attribute tests, in document order per page.

    ``attrs`` maps an attribute name to ``True`` (must be present) or to the
    value it must equal. Rows carry the position, trimmed text and all
    attributes of the element.
    """
    src = pages.select(F.col(id_col).cast("long"), F.col(html_col))
    return src.mapInArrow(_element_batches(tag, dict(attrs or {})), ELEMENT_SCHEMA)


def html_links(pages: DataFrame, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """One row per ``a`` element with an ``href``: page, position, decoded href and trimmed text."""
    src = pages.select(F.col(id_col).cast("long"), F.col(html_col))
    return src.mapInArrow(_links_batches, LINK_SCHEMA)


def html_cards(pages: DataFrame, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """One row per result card: first title text, first link ``href`` and first image ``src``."""
    src = pages.select(F.col(id_col).cast("long"), F.col(html_col))
    return src.mapInArrow(_cards_batches, CARD_SCHEMA)


def html_records(pages: DataFrame, container: tuple[str, str], fields: dict[str, tuple[str, str | None, str | None]],
                 id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """One row per container element, numbered per page, with a text column per field.

    ``container`` is a tag and a class. A field is a tag, a class or None, and
    an attribute or None: its first match inside the container gives that
    attribute, or the trimmed text without one. Missing fields are null.
    """
    def run(batches):
        import pyarrow as pa

        schema = pa.schema([("page_id", pa.int64()), ("record_index", pa.int32()), *((f, pa.string()) for f in fields)])
        for batch in batches:
            rows = []
            for page, html in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                scanner = RecordScanner(container, fields)
                scanner.feed(html or "")
                scanner.close()
                rows += [(page, i, *values) for i, values in enumerate(scanner.values(), start=1)]
            columns = list(zip(*rows, strict=True)) or [()] * len(schema)
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)

    out = T.StructType([T.StructField("page_id", T.LongType()), T.StructField("record_index", T.IntegerType()),
                        *[T.StructField(f, T.StringType()) for f in fields]])
    return pages.select(F.col(id_col).cast("long"), F.col(html_col)).mapInArrow(run, out)
