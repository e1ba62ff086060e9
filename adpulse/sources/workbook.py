"""Reading chosen columns of one sheet from many spreadsheet workbooks at once.

Workbooks are listed with the ``binaryFile`` source and parsed in a batched
Arrow stage, one file per row, so many workbooks are read in parallel and
none passes through the Spark driver. The parser needs only the standard library:
a workbook is a zip of XML parts (workbook, relationships, shared strings and
one part per sheet). Cells may be sparse; missing cells are null. Values come
back as text (numbers in their stored form); cast them with a schema.
Spreadsheet dates are day serials: see :func:`serial_to_date`.
"""

from __future__ import annotations

import io
import re
import sys
import zipfile
import xml.etree.ElementTree as ET

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Parsing runs on executors; ship this module's code with the tasks.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
       "rel": "http://schemas.openxmlformats.org/package/2006/relationships"}
_REF = re.compile(r"([A-Z]+)(\d+)")


def _col_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(el) -> str:
    return "".join(t.text or "" for t in el.iter(f"{{{_NS['m']}}}t"))


def sheet_rows(data: bytes, sheet: str) -> list[list[str | None]]:
    """All rows of the named sheet as lists of cell text (None for empty cells)."""
    with zipfile.ZipFile(io.BytesIO(data)) as z:
        wb = ET.fromstring(z.read("xl/workbook.xml"))
        rid = None
        for s in wb.iter(f"{{{_NS['m']}}}sheet"):
            if s.get("name") == sheet:
                rid = s.get(f"{{{_NS['r']}}}id")
        if rid is None:
            return []
        rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
        target = next(r.get("Target") for r in rels.iter(f"{{{_NS['rel']}}}Relationship") if r.get("Id") == rid)
        part = target.lstrip("/") if target.startswith("/") else f"xl/{target}"
        shared: list[str] = []
        if "xl/sharedStrings.xml" in z.namelist():
            sst = ET.fromstring(z.read("xl/sharedStrings.xml"))
            shared = [_text(si) for si in sst.iter(f"{{{_NS['m']}}}si")]
        ws = ET.fromstring(z.read(part))
    rows: list[list[str | None]] = []
    for row in ws.iter(f"{{{_NS['m']}}}row"):
        cells: dict[int, str | None] = {}
        pos = -1
        for c in row.iter(f"{{{_NS['m']}}}c"):
            ref = c.get("r")
            pos = _col_index(_REF.match(ref).group(1)) if ref else pos + 1
            kind = c.get("t")
            v = c.find(f"{{{_NS['m']}}}v")
            if kind == "inlineStr":
                val = _text(c)
            elif v is None:
                val = None
            elif kind == "s":
                val = shared[int(v.text)]
            elif kind == "b":
                val = "TRUE" if v.text == "1" else "FALSE"
            else:
                val = v.text
            cells[pos] = val
        width = max(cells) + 1 if cells else 0
        rows.append([cells.get(i) for i in range(width)])
    return rows


def _parse_batches(sheet: str, columns: list[str]):
    def parse(batches):
        import pyarrow as pa

        names = ["source_file", *columns]
        for batch in batches:
            paths, blobs = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            out: dict[str, list] = {n: [] for n in names}
            for path, blob in zip(paths, blobs):
                rows = sheet_rows(blob, sheet)
                if not rows:
                    continue
                header = [h.strip() if isinstance(h, str) else h for h in rows[0]]
                index = {h: i for i, h in enumerate(header) if h is not None}
                missing = [c for c in columns if c not in index]
                if missing:
                    raise ValueError(f"{path}: sheet {sheet} lacks columns {missing}")
                for r in rows[1:]:
                    if not any(v not in (None, "") for v in r):
                        continue
                    out["source_file"].append(path)
                    for c in columns:
                        i = index[c]
                        out[c].append(r[i] if i < len(r) else None)
            yield pa.RecordBatch.from_pydict(out, schema=pa.schema([(n, pa.string()) for n in names]))
    return parse


def read_workbooks(spark: SparkSession, path: str, sheet: str, columns: list[str],
                   glob: str = "*.xlsx", schema: T.StructType | None = None) -> DataFrame:
    """Chosen columns (by header text) of ``sheet`` from every workbook under ``path``.

    Returns ``source_file`` plus the columns as text, or cast by ``schema``
    (a field per chosen column, by name) when given.
    """
    files = (spark.read.format("binaryFile").option("pathGlobFilter", glob)
             .option("recursiveFileLookup", True).load(path).select("path", "content"))
    out_schema = T.StructType([T.StructField(n, T.StringType()) for n in ["source_file", *columns]])
    text = files.mapInArrow(_parse_batches(sheet, columns), out_schema)
    if schema is None:
        return text
    types = {f.name: f.dataType for f in schema.fields}
    return text.select("source_file", *[F.col(f"`{c}`").cast(types.get(c, T.StringType())).alias(c)
                                        for c in columns])


def serial_to_date(c) -> Column:
    """Spreadsheet day serial (1900 date system) to a date."""
    col = F.col(c) if isinstance(c, str) else c
    return F.date_add(F.lit("1899-12-30").cast("date"), F.floor(col.cast("double")).cast("int"))
