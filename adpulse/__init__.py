"""adpulse: campaign and media analytics as composable Spark DataFrame jobs.

Sub-packages:

* ``sources``   typed readers and writers (Parquet tables, CSV, workbooks, JSON
                records, snapshots, timestamped reports).
* ``functions`` column-expression builders (KPIs, funnel rules, text, dates,
                codecs) that stay inside whole-stage code generation.
* ``operators`` DataFrame-to-DataFrame building blocks (grouped sums, level
                rollups, z-scores, date buckets, lookups, tree walks, ranking,
                HTML extraction).
* ``plans``     end-to-end jobs: campaign QA, feed stitching, cross-channel
                reporting, media planning, mail and drive records, page cards.
* ``streaming`` incremental jobs over the daily fact table.
"""

__version__ = "0.1.0"
