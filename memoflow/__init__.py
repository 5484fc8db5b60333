"""memoflow: incremental curation of a recordings dataset on Apache Spark.

A catalog of voice recordings is detected into fixed-size metadata shards,
the shards are filled with audio payloads and embedded transcripts from the
media files, complete shards are published to a Parquet dataset, and the
daemon's log is turned into run reports.  Progress is never kept in a state
table: every job derives its work list from the data itself (an id is in a
shard, a payload is not null, a key is published), so each job can be
stopped and re-run safely.

Sub-packages:

* ``sources``   -- readers: catalog tables and the SQLite catalog, shard and
                   published datasets, media files, listing pages, daemon logs.
* ``functions`` -- column expressions: epoch rendering, shard names, listing
                   paths, transcript decoding, payload transforms.
* ``operators`` -- DataFrame-to-DataFrame building blocks (known sets,
                   detection, shard state, enrichment, publishing, log reports).
* ``sinks``     -- writers: shard store, published dataset with audio feature
                   metadata, audit records.
* ``plans``     -- whole jobs over a folder of tables (detect, process,
                   publish, status, one daemon pass).
* ``streaming`` -- Structured Streaming versions of detection, log follow,
                   phase summary and payload filling.
"""

__version__ = "0.1.0"
