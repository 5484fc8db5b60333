"""Fixed schemas and constants of the shard and published datasets."""

from __future__ import annotations

from pyspark.sql import types as T

# Seconds between the Unix epoch and 2001-01-01T00:00:00Z, the catalog's epoch.
CATALOG_EPOCH_OFFSET = 978307200

# Directory that catalog paths (ZPATH) are relative to.
DEFAULT_RECORDINGS_DIR = "/data/memos/Recordings"

# Suffix of an uncommitted staging copy of a shard.
STAGING_SUFFIX = "_tmp"

# Default number of rows per shard.
DEFAULT_SHARD_ROWS = 10

# Catalog columns: required ones, then optional ones with their Spark types.
REQUIRED_CATALOG_COLUMNS = ("Z_PK", "ZDATE", "ZPATH")
OPTIONAL_CATALOG_COLUMNS = {
    "ZCUSTOMLABEL": "string",
    "ZENCRYPTEDTITLE": "string",
    "ZDURATION": "double",
    "ZTRANSCRIPTION": "string",
    "ZLATITUDE": "double",
    "ZLONGITUDE": "double",
    "ZPLACENAME": "string",
    "ZDEVICE": "string",
    "ZFOLDER": "string",
}

# Metadata columns shared by shards and published files, in file order.
METADATA_FIELDS = [
    T.StructField("title", T.StringType()),
    T.StructField("created_at", T.StringType()),
    T.StructField("duration_seconds", T.DoubleType()),
    T.StructField("transcription", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("place_name", T.StringType()),
    T.StructField("device", T.StringType()),
    T.StructField("folder", T.StringType()),
]
METADATA_COLUMNS = [f.name for f in METADATA_FIELDS]

# Columns produced by projecting a catalog row (everything but payloads).
PROJECTED_COLUMNS = ["recording_id", "audio_path"] + METADATA_COLUMNS

# Shard row schema, without the shard name.
SHARD_ROW_FIELDS = [
    T.StructField("recording_id", T.LongType()),
    T.StructField("audio", T.BinaryType()),
    T.StructField("audio_original", T.BinaryType()),
    T.StructField("audio_path", T.StringType()),
] + METADATA_FIELDS
SHARD_ROW_COLUMNS = [f.name for f in SHARD_ROW_FIELDS]

# A shard table row: shard name first, then the row.
SHARD_SCHEMA = T.StructType([T.StructField("shard", T.StringType())] + SHARD_ROW_FIELDS)
SHARD_COLUMNS = SHARD_SCHEMA.fieldNames()

# Audio as stored in a published file.
AUDIO_STRUCT = T.StructType(
    [T.StructField("bytes", T.BinaryType()), T.StructField("path", T.StringType())]
)

# Published file row (file content, without the file name).
PUBLISHED_ROW_FIELDS = [
    T.StructField("recording_id", T.LongType()),
    T.StructField("audio", AUDIO_STRUCT),
    T.StructField("audio_original", AUDIO_STRUCT),
] + METADATA_FIELDS
PUBLISHED_ROW_COLUMNS = [f.name for f in PUBLISHED_ROW_FIELDS]
PUBLISHED_ROW_SCHEMA = T.StructType(PUBLISHED_ROW_FIELDS)

# A published dataset row with the file it was read from.
PUBLISHED_SCHEMA = T.StructType([T.StructField("file", T.StringType())] + PUBLISHED_ROW_FIELDS)

# Folder of data files inside the published dataset.
PUBLISHED_DATA_DIR = "data"

# Columns declared as audio features in published file metadata.
AUDIO_COLUMNS = ("audio", "audio_original")
