"""Publish an output as CSV: one document per feed, or one dump for all feeds.

Regardless of size, a document consists of one or more *parts*, listed in order by a manifest. A
part is a partition folder ``shelf=K/feed_id=N/first_record=M``, where ``shelf`` is a hash bucket of
the feed ID. It holds one CSV file that starts with the header. Files are immutable and become
visible only once the manifest references them, so shops see the previous document until the next
one is complete.

On a mounted file system, tasks read and write the :mod:`files <stockloom.sources.part_files>`
directly. Storage that is only accessible through Hadoop uses Spark's reader and writer.
"""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockloom.functions.csv_text import quote_cell, split_records
from stockloom.functions.quantities import format_quantity
from stockloom.layout import CATALOG_HEADERS, FEED_KEY
from stockloom.operators.key_sets import KeySet
from stockloom.operators.ordered import position, with_running_aggregates
from stockloom.operators.reports import export_order, report_order
from stockloom.session import changed_settings, shuffle_partitions
from stockloom.sources.csv_dumps import CSV_OPTIONS
from stockloom.sources.folders import Folder
from stockloom.sources.loads import FULL_LOAD, get_latest_folder, write_load
from stockloom.sources.part_files import read_part_files, write_part_files
from stockloom.sources.scratch import materialize
from stockloom.sources.stored_table import StoredTable

RECORDS_PER_FILE = 200_000
DEFAULT_LOCATION = "quantity"

# Entries in a directory are created serially, so bucket the feeds to avoid contention among tasks.
NUM_BUCKETS = 256

# Empty cells are written unquoted. The writer quotes a first cell that starts with the comment
# character, so use a character that requires quoting anyway.
_WRITE_OPTIONS = CSV_OPTIONS | {"emptyValue": "", "comment": ","}

_LISTING_PARALLELISM_CONF = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_PART_KEY = ("feed_id", "first_record")
_PARTITION_COLUMNS = ("shelf", *_PART_KEY)
_MANIFEST_SCHEMA = (
    "feed_id long, first_record long, record_count long, publication string, part_folder string, "
    "request_id long, job_key long"
)


class CsvDocumentStore:
    """Store for the published CSV documents of one output, with records sorted by ``order``.

    ``manifest`` has one row per part. Its ``request_id`` and ``job_key`` identify the refresh that
    published the part, if any.
    """

    def __init__(
        self,
        folder: Folder,
        order: Sequence[Column],
        records_per_file: int = RECORDS_PER_FILE,
    ) -> None:
        self.manifest = StoredTable(folder, _MANIFEST_SCHEMA)
        self._files = folder / "csv"
        self._order = order
        self._records_per_file = records_per_file

    def publish(self, df: DataFrame, feeds: DataFrame) -> None:
        """Overwrite all documents, writing one for each feed in ``feeds`` or ``df``.

        The feed's ``location_name`` is used as the quantity column header. ``df`` is scanned
        several times and should come from a stored table.
        """
        self.manifest.overwrite(self._write_parts(df, feeds))

    def republish(self, df: DataFrame, feeds: DataFrame) -> None:
        """Like :meth:`publish`, but upsert the documents, leaving other feeds unchanged."""
        self.manifest.upsert(self._write_parts(df, feeds))

    def part_folders(self, feed_id: int) -> list[str]:
        """Return the URIs of a feed's part folders, in record order."""
        parts = self.manifest.read().where(F.col("feed_id") == feed_id)
        return [
            uri
            for _, uri in sorted(parts.select("first_record", "part_folder").collect())
        ]

    def read(self, feeds: KeySet | None = None) -> DataFrame:
        """Read the published records as text, numbered per document with the header as record 0."""
        return (
            self._with_texts(self.manifest.read(feeds))
            .select("*", F.posexplode(split_records("text")).alias("index", "record"))
            .where("index > 0 OR first_record = 1")
            .selectExpr(
                "feed_id",
                "first_record - 1 + index AS record_no",
                "record",
                "request_id",
                "job_key",
            )
        )

    def obsolete_folders(self) -> list[str]:
        """List unreferenced publication folders, which are safe to delete if no job is publishing."""
        existing = set(self._files.names_descending("publication=*"))
        unreferenced = existing - self._publications(self.manifest.read())
        return [(self._files / name).uri for name in sorted(unreferenced)]

    @staticmethod
    def _publications(parts: DataFrame) -> set[str]:
        return {
            f"publication={name}"
            for (name,) in parts.select("publication").distinct().collect()
        }

    def _with_texts(self, parts: DataFrame) -> DataFrame:
        """Add each part's file contents to its manifest row as ``text``."""
        root = self._files.mounted_path()
        relative_path = _relative_part_folder(F.col("part_folder"))
        if root is None:
            files = self._read_files(self._publications(parts))
            return files.join(parts.withColumn("place", relative_path), "place")
        folder = F.concat(F.lit(f"{root}/"), relative_path)
        # Manifest size does not reflect the cost of reading the files, so repartition explicitly.
        repartitioned_df = parts.repartition(
            shuffle_partitions(self._files.spark), *_PART_KEY
        )
        return read_part_files(
            repartitioned_df.withColumn("folder", folder).drop("part_folder")
        )

    def _read_files(self, publications: set[str]) -> DataFrame:
        spark = self._files.spark
        if not publications:
            return spark.createDataFrame([], "text string, place string")
        folders = [(self._files / name).uri for name in publications]
        # Cap listing parallelism: by default Spark launches one listing task per bucket folder.
        with changed_settings(
            spark,
            {_LISTING_PARALLELISM_CONF: str(spark.sparkContext.defaultParallelism)},
        ):
            files = spark.read.text(folders, wholetext=True, recursiveFileLookup=True)
        return files.select(
            "value", _relative_part_folder(F.col("_metadata.file_path"))
        ).toDF("text", "place")

    def _write_parts(self, df: DataFrame, feeds: DataFrame) -> DataFrame:
        """Write the part files of a new publication and return its manifest rows."""
        publication_id = uuid.uuid4().hex
        part_size = self._records_per_file
        target = self._files / f"publication={publication_id}"
        parts = materialize(
            df.groupBy("feed_id")
            .count()
            .join(feeds, "feed_id", "full")
            .where("feed_id IS NOT NULL")
            .selectExpr(
                "*",
                f"explode(sequence(1, greatest(count, 1), {part_size})) AS first_record",
            )
        )
        columns = _cell_columns(df)
        location = F.coalesce(
            F.nullif("location_name", F.lit("")), F.lit(DEFAULT_LOCATION)
        )
        header_labels = {name: F.lit(_get_header(name)) for name in columns} | {
            "quantity": location
        }
        header_rows = parts.withColumns(header_labels).select(*_PART_KEY, *columns)
        records = self._in_parts(df, parts).withColumns(
            {
                "sort_key": F.struct(*self._order),
                "quantity": format_quantity("quantity"),
            }
        )
        # File creation dominates the write cost, so partitions must not be coalesced by size.
        # Header rows have a null sort key and therefore sort first.
        lines = (
            records.unionByName(header_rows, allowMissingColumns=True)
            .repartition(shuffle_partitions(target.spark), *_PART_KEY)
            .withColumn("shelf", _bucket_id())
            .sortWithinPartitions(*_PARTITION_COLUMNS, "sort_key")
            .select(*_PARTITION_COLUMNS, *columns)
        )
        _write_lines(lines, target)
        manifest_rows = parts.withColumn("shelf", _bucket_id()).withColumns(
            {
                "record_count": F.expr(
                    f"least(coalesce(count, 0) - first_record + 1, {part_size})"
                ),
                "publication": F.lit(publication_id),
                "part_folder": _part_folder(F.lit(target.uri)),
            }
        )
        return manifest_rows.unionByName(
            self.manifest.no_rows(), allowMissingColumns=True
        )

    def _in_parts(self, df: DataFrame, parts: DataFrame) -> DataFrame:
        """Assign each row to a part by adding the part's ``first_record``.

        Row numbering takes several passes, so it is only done for multi-part documents.
        """
        multi_part_feeds = KeySet.of(parts.where("first_record > 1"))
        single_part_df = multi_part_feeds.omit(df).withColumn(
            "first_record", F.lit(1).cast("long")
        )
        if multi_part_feeds.is_empty:
            return single_part_df
        numbered_df = with_running_aggregates(
            multi_part_feeds.pick(df), FEED_KEY, self._order, record_no=position()
        )
        first_record = F.expr(f"record_no - (record_no - 1) % {self._records_per_file}")
        return single_part_df.unionByName(
            numbered_df.withColumn("first_record", first_record).drop("record_no")
        )


def get_export_documents(output: Folder) -> CsvDocumentStore:
    """Return the store for a job's exports, with records sorted by ascending quantity."""
    return CsvDocumentStore(output / "export_files", export_order())


def get_missing_report_documents(output: Folder) -> CsvDocumentStore:
    """Return the store for a job's missing reports, with records sorted by product."""
    return CsvDocumentStore(output / "missing_files", report_order())


def publish_dump(
    folder: Folder,
    df: DataFrame,
    order: Sequence[Column],
    location: str = DEFAULT_LOCATION,
) -> None:
    """Write all feeds' rows as sorted CSV files, using ``location`` as the quantity header."""
    header_labels = {name: _get_header(name) for name in df.columns} | {
        "quantity": location
    }
    formatted_df = df.orderBy("feed_id", *order).withColumn(
        "quantity", format_quantity("quantity")
    )
    writer = formatted_df.toDF(*header_labels.values()).write.options(**_WRITE_OPTIONS)
    write_load(folder, FULL_LOAD, lambda load_folder: writer.csv(load_folder.uri))


def read_dump(folder: Folder) -> DataFrame:
    """Read the latest published dump as strings, using its header for the column names."""
    reader = folder.spark.read.options(**CSV_OPTIONS, multiLine=True)
    return reader.csv(get_latest_folder(folder).uri)


def _write_lines(lines: DataFrame, target: Folder) -> None:
    """Write one CSV file per part. ``lines`` must already be partitioned and sorted by part."""
    root = target.mounted_path()
    if root is None:
        writer = lines.write.options(**_WRITE_OPTIONS, maxRecordsPerFile=0)
        writer.partitionBy(*_PARTITION_COLUMNS).csv(target.uri, header=False)
        return
    record = F.concat_ws(",", *map(quote_cell, lines.drop(*_PARTITION_COLUMNS).columns))
    write_part_files(
        lines.withColumns({"folder": _part_folder(F.lit(root)), "record": record})
    )


def _bucket_id() -> Column:
    return F.pmod(F.xxhash64(F.col("feed_id").cast("long")), F.lit(NUM_BUCKETS))


def _part_folder(publication_path: Column) -> Column:
    return F.concat(
        publication_path,
        *(F.concat(F.lit(f"/{name}="), name) for name in _PARTITION_COLUMNS),
    )


def _relative_part_folder(uri: Column) -> Column:
    """Extract a part's path from ``publication=`` onward, independent of URI scheme or mount."""
    return F.regexp_extract(uri, r"(?s).*/(publication=.*/first_record=\d+)", 1)


def _cell_columns(df: DataFrame) -> list[str]:
    return [name for name in df.columns if name not in FEED_KEY]


def _get_header(column: str) -> str:
    return CATALOG_HEADERS.get(column, column)
