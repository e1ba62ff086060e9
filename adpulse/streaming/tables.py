"""Small helpers for tables kept current by streaming or incremental jobs.

A kept table is a folder of numbered versions (``v=<n>``), each a complete
Parquet dataset with Spark's ``_SUCCESS`` marker. Writers add a version and
never modify an existing one; readers take the highest finished version. A
writer stopped half-way leaves an unfinished folder that readers skip and
the next attempt of the same number overwrites.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether the path exists on its file system."""
    _, p, fs = _fs(spark, path)
    return bool(fs.exists(p))


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether the path is an existing folder."""
    _, p, fs = _fs(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def finished_versions(spark: SparkSession, table: str) -> list[int]:
    """Numbers of the kept table's finished versions, ascending."""
    jvm, base, fs = _fs(spark, table)
    if not fs.exists(base):
        return []
    out = []
    for status in fs.listStatus(base):
        name = status.getPath().getName()
        if name.startswith("v=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            out.append(int(name[2:]))
    return sorted(out)


def version_path(table: str, version: int) -> str:
    """Folder of one version of a kept table."""
    return f"{table.rstrip('/')}/v={version:012d}"


def read_latest(spark: SparkSession, table: str) -> DataFrame | None:
    """The newest finished version of a kept table, or None."""
    versions = finished_versions(spark, table)
    if not versions:
        return None
    return spark.read.parquet(version_path(table, versions[-1]))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file through the Hadoop file system (any scheme Spark can reach)."""
    _, p, fs = _fs(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    """A small text file's content, or None when it does not exist."""
    jvm, p, fs = _fs(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def file_stamps(spark: SparkSession, files: list[str]) -> dict[str, str]:
    """Size and modification time of each of the ``files``, given as :meth:`DataFrame.inputFiles` names them."""
    stamps = {}
    for folder in {f.rsplit("/", 1)[0] for f in files}:
        jvm, _, fs = _fs(spark, folder)
        for status in fs.listStatus(jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(folder))):
            name = status.getPath().toUri().toString().rsplit("/", 1)[1]
            stamps[f"{folder}/{name}"] = f"{status.getLen()}@{status.getModificationTime()}"
    return {f: stamps[f] for f in files if f in stamps}


def state_dir(spark: SparkSession, base: str, source: str) -> str:
    """The folder below ``base`` for what a job keeps of the Parquet files at ``source`` between runs.

    New files continue in the same folder. Once a file that an earlier run has seen
    is changed or gone, the kept results no longer describe the source, so the job
    gets a new, empty folder and reads everything again.
    """
    record = f"{base}/source.json"
    known = json.loads(read_text(spark, record) or '{"number": 0, "files": {}}')
    files = file_stamps(spark, spark.read.parquet(source).inputFiles())
    if any(files.get(f) != stamp for f, stamp in known["files"].items()):
        known["number"] += 1
    if files != known["files"]:
        write_text(spark, record, json.dumps({"number": known["number"], "files": files}))
    return f"{base}/state={known['number']}"


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names in a folder, sorted; empty when it does not exist."""
    _, p, fs = _fs(spark, folder)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))
