"""Writing one file per row (attachments, images) from inside the tasks.

Each task writes its own rows through ``pyarrow.fs``, which reaches local,
HDFS and object-store paths alike, so no bytes pass through the Spark driver. Names
must be unique within the folder (see the numbering operators); a write is
idempotent, so a retried task rewrites the same files.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The writer runs on executors; ship this module's code with the tasks.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_RESULT = T.StructType([T.StructField("file_name", T.StringType()), T.StructField("path", T.StringType()),
                        T.StructField("n_bytes", T.LongType())])


def write_binary_files(df: DataFrame, folder: str, name_col: str, content_col: str) -> DataFrame:
    """Write each non-null ``content_col`` as ``folder/<name_col>``; returns what was written.

    The returned DataFrame is lazy: count or save it to perform the writes.
    """
    target = folder.rstrip("/")

    def write(batches):
        import pyarrow as pa
        from pyarrow import fs as pafs

        filesystem, base = pafs.FileSystem.from_uri(target)
        filesystem.create_dir(base, recursive=True)
        for batch in batches:
            names = batch.column(0).to_pylist()
            blobs = batch.column(1).to_pylist()
            out_names, out_paths, out_sizes = [], [], []
            for name, blob in zip(names, blobs):
                if name is None or blob is None:
                    continue
                safe = name.replace("/", "_")
                path = f"{base}/{safe}"
                with filesystem.open_output_stream(path) as fh:
                    fh.write(blob)
                out_names.append(name)
                out_paths.append(f"{target}/{safe}")
                out_sizes.append(len(blob))
            yield pa.RecordBatch.from_arrays(
                [pa.array(out_names, pa.string()), pa.array(out_paths, pa.string()),
                 pa.array(out_sizes, pa.int64())], schema=pa.schema(
                    [("file_name", pa.string()), ("path", pa.string()), ("n_bytes", pa.int64())]))

    rows = df.select(F.col(name_col).alias("n"), F.col(content_col).alias("c"))
    return rows.mapInArrow(write, _RESULT)
