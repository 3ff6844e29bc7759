"""A landing folder of real CSV files, read into the (manifest, rows) pair.

Feeds put headered CSV files into ``<root>/feed_NNN/``.  Files differ in their
headers (reordered columns, an extra ``notes`` column, missing columns), so a
single CSV read would bind columns by position and shift values.  Instead:

* the manifest lists every ``*.csv*`` file and reads its first line, and no
  more of it, as its header;
* files are read with positional columns; each row meets its file's header
  through a join, and every column takes its value from the position its name
  has in that header, so a column missing from a file is null and values never
  move.

The result has the same shape as the landing tables, so every job in
clinicflow runs on it unchanged.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicflow.functions.parsing import header_fields
from clinicflow.schema import TEXT_COLUMNS
from clinicflow.sinks.csv_files import READ_OPTIONS

LANDING_GLOB = "*.csv*"

# What Spark's file listing gives of each file; the content is never read.
LISTING_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"

# Bytes read at a time while looking for the end of a header.
HEADER_BYTES = 4096


def first_line(uri: str) -> str:
    """The first line of a text file, without its line end."""
    system, path = fs.FileSystem.from_uri(uri)
    line = b""
    with system.open_input_file(path) as file:
        while b"\n" not in line and (part := file.read(HEADER_BYTES)):
            line += part
    return line.split(b"\n", 1)[0].removesuffix(b"\r").decode("utf-8", "replace")


def listed(files: DataFrame) -> DataFrame:
    """What is needed of Spark's file listing; leaving the content out keeps it unread."""
    return files.select(F.col("_metadata.file_path").alias("source_file"), F.col("modificationTime").alias("arrived_at"), "path")


def describe_files(listing: DataFrame) -> DataFrame:
    """One record per listed file: file_id, source_file, arrived_at, header and path.

    ``source_file`` is the file's URI, with a space as ``%20``; ``path`` is the same
    place as a plain path.  Headers are read by the tasks, from any file system that
    Arrow can open: local folders, HDFS and the common object stores.
    """

    def with_header(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            headers = pa.array([first_line(uri) for uri in batch["source_file"].to_pylist()], pa.string())
            yield pa.record_batch([*batch.columns, headers], [*batch.schema.names, "header"])

    described = listing.mapInArrow(with_header, "source_file string, arrived_at timestamp, path string, header string")
    return described.select(F.xxhash64("source_file").alias("file_id"), "source_file", "arrived_at", "header", "path")


def scan_manifest(spark: SparkSession, root: str, name_glob: str = LANDING_GLOB) -> DataFrame:
    """The records of all files below a folder.

    ``name_glob`` narrows the files by name, for example to one day's files
    (``health_data_20240102.csv``), so only those are listed and opened.
    """
    reader = spark.read.format("binaryFile").option("pathGlobFilter", name_glob).option("recursiveFileLookup", "true")
    return describe_files(listed(reader.load(root))).drop("path")


def literal_path(path: str) -> str:
    """A path that Spark's readers take as it is, without looking for patterns in it."""
    return "".join(f"\\{c}" if c in "{}[]*?\\" else c for c in path)


def scan_rows(
    spark: SparkSession, places: str | list[str], manifest: DataFrame, name_glob: str = LANDING_GLOB
) -> DataFrame:
    """Rows of CSV files, bound to columns by each file's own header.

    ``places`` is a folder or a list of files, all of them in the manifest.  They are
    read in one pass with positional columns (the CSV reader drops each file's header
    line); joining the manifest gives every row its file's header, and each text column
    takes the position its name has there.  Pass the manifest's ``name_glob`` to open
    only the files that it lists.
    """
    width = manifest.select(F.max(F.size(header_fields("header")))).first()[0] or 0
    if width == 0:
        return spark.createDataFrame([], "file_id bigint, " + ", ".join(f"{c} string" for c in TEXT_COLUMNS))
    positional = ", ".join(f"_c{i} string" for i in range(width))
    reader = spark.read.options(**{**READ_OPTIONS, "mode": "PERMISSIVE"}).schema(positional)
    data = reader.option("recursiveFileLookup", "true").option("pathGlobFilter", name_glob).csv(places)
    data = data.select(F.col("_metadata.file_path").alias("source_file"), *[f"_c{i}" for i in range(width)])
    # Each header is taken apart once, not again for every row of its file.
    names = header_fields("header")
    places = [(F.array_position(names, F.lit(c)) - 1).cast("int").alias(f"{c}_place") for c in TEXT_COLUMNS]
    joined = data.join(manifest.select("source_file", "file_id", *places), "source_file")
    values = F.array(*[f"_c{i}" for i in range(width)])
    return joined.select("file_id", *[F.get(values, F.col(f"{c}_place")).alias(c) for c in TEXT_COLUMNS])


def scan_landing_folder(spark: SparkSession, root: str, name_glob: str = LANDING_GLOB) -> tuple[DataFrame, DataFrame]:
    """The (manifest, rows) pair of a landing folder of CSV files.

    With ``name_glob`` only matching files are listed and read: a daily run
    passes its day's file name and touches nothing else.  The manifest is kept,
    because every later step needs it.
    """
    manifest = scan_manifest(spark, root, name_glob).persist()
    return manifest, scan_rows(spark, root, manifest, name_glob)
