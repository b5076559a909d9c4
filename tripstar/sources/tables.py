"""Input folders and the warehouse's table store.

``TripSources`` names the input tables of one folder (raw trips, the zone
lookup, a delivered monthly file, code-list deliveries) and reads them with
the warehouse's types.

``TableStore`` keeps the warehouse's tables under one root on shared
storage.  A rebuild never deletes or rewrites files in place: each write
goes to a fresh snapshot folder, and readers take the newest snapshot that
Spark committed (it holds a ``_SUCCESS`` marker).  So a plan may read a
table and write its successor, a failed write leaves the previous version
readable, and an interrupted job can simply be run again.  Old snapshots
stay until an operator's retention job removes them.

The raw trips instead get a folder for each load, which counts once the load
log names it.
"""

from __future__ import annotations

import functools
import hashlib
import os
import random
import time
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripstar import schemas

WAREHOUSE_CONF = "spark.tripstar.warehouse.dir"


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _hadoop_fs(spark, path)
    return bool(fs.exists(jpath))


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty if it is absent)."""
    fs, jpath = _hadoop_fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(str(status.getPath().getName()) for status in fs.listStatus(jpath))


def glob_names(spark: SparkSession, pattern: str) -> list[str]:
    """Base names of the files matching a glob pattern, sorted."""
    fs, jpath = _hadoop_fs(spark, pattern)
    statuses = fs.globStatus(jpath)
    return sorted(str(s.getPath().getName()) for s in statuses) if statuses else []


def file_stamps(spark: SparkSession, pattern: str) -> list[tuple[str, str]]:
    """Path, and size and time of change, of every file that a pattern matches, folders' files included."""
    fs, jpath = _hadoop_fs(spark, pattern)
    stamps = []
    for match in fs.globStatus(jpath) or []:
        files = fs.listFiles(match.getPath(), True)
        while files.hasNext():
            status = files.next()
            stamps.append((status.getPath().toString(), f"{status.getLen()}|{status.getModificationTime()}"))
    return stamps


def input_fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """A digest of every file under ``paths``: its path, length and modification time.

    Only file metadata is listed, so it costs no scan; any file added,
    replaced or removed changes it.
    """
    entries = []
    for path in paths:
        fs, jpath = _hadoop_fs(spark, path)
        if not fs.exists(jpath):
            entries.append(f"{path}|missing")
            continue
        files = fs.listFiles(jpath, True)
        while files.hasNext():
            status = files.next()
            entries.append(f"{status.getPath().toString()}|{status.getLen()}|{status.getModificationTime()}")
    return hashlib.sha1("\n".join(sorted(entries)).encode("utf-8")).hexdigest()


def rename_path(spark: SparkSession, source: str, target: str) -> None:
    fs, jsource = _hadoop_fs(spark, source)
    _, jtarget = _hadoop_fs(spark, target)
    if not fs.rename(jsource, jtarget):
        raise OSError(f"could not rename {source} to {target}")


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns in order, casting only where types differ."""
    types = dict(df.dtypes)
    cols = []
    for field in schema.fields:
        if types.get(field.name) == field.dataType.simpleString():
            cols.append(F.col(field.name))
        else:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
    return df.select(*cols)


#: Tables of the raw layer in a ``TableStore``.
APPENDED_TRIPS = "raw/appended_trips"
ZONE_LOOKUP = "raw/taxi_zones"


def with_flag_type(trips: DataFrame, data_type: str | None) -> DataFrame:
    """The trips with the declared type of the store-and-forward flag, such as ``char(1)``, on its column.

    Spark holds such columns as strings and keeps their type as metadata, which
    tables saved from them take over.
    """
    if data_type is None:
        return trips
    flag = F.col("store_and_fwd_flag").alias("store_and_fwd_flag", metadata={"__CHAR_VARCHAR_TYPE_STRING": data_type})
    return trips.withColumn("store_and_fwd_flag", flag)


class TripSources:
    """The input tables kept as ``<name>.parquet`` in one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def raw_trips(self) -> DataFrame:
        """The raw trips table with its 23 columns and types, a retyped flag included."""
        trips = conform(self.spark.read.parquet(self.path("taxi_trips")), schemas.RAW_TRIPS)
        return with_flag_type(trips, RawTripsTable.in_store(TableStore.for_source(self.spark, self.root)).flag_type())

    def reloaded_trips(self) -> DataFrame:
        """A later load of trips, with the columns and types of the raw trips."""
        return conform(self.spark.read.parquet(self.path("reloaded_trips")), schemas.RAW_TRIPS)

    def zones_path(self) -> str:
        """Where the zone lookup is: the one last loaded, or the folder's own table if that is newer."""
        given = self.path("taxi_zones")
        loaded = TableStore.for_source(self.spark, self.root).current_location(ZONE_LOOKUP)
        if loaded is None:
            return given
        changed = max([int(stamp.split("|")[1]) for _, stamp in file_stamps(self.spark, given)], default=0)
        return loaded if snapshot_micros(loaded) >= 1000 * changed else given

    def zones(self) -> DataFrame:
        """The zone lookup: locationid, borough, zone, service_zone."""
        return conform(self.spark.read.parquet(self.zones_path()), schemas.ZONES)

    def code_entries(self) -> DataFrame:
        return conform(self.spark.read.parquet(self.path("code_entries")), schemas.CODE_ENTRIES)

    def landing_file(self) -> str:
        """Path of the delivered monthly file waiting to be loaded."""
        return self.path("landing_trips")

    def landing_glob(self) -> str:
        """Pattern matching the delivered files as they arrive in the folder."""
        return self.arriving("landing_trips")

    def arriving(self, name: str) -> str:
        """Pattern matching a table's files as they arrive (``<name>*.parquet``).

        Streams read files by pattern, so new files of the same table that
        land in the folder are picked up by a running or restarted stream.
        """
        return f"{self.root}/{name}*.parquet"


#: Stands for a quoted empty text while a CSV file is read; no text holds this noncharacter.
EMPTY_TEXT = "\uffff"


def read_zone_lookup_csv(spark: SparkSession, path: str) -> DataFrame:
    """The zone lookup from a CSV file with the header ``LocationID,Borough,Zone,service_zone``.

    Texts stay exactly as written, line breaks and outer spaces included; an
    empty field is null and a quoted one is empty text.  Ids stay text until
    they are checked (``checked_zones``).
    """
    reader = spark.read.schema("LocationID string, Borough string, Zone string, service_zone string")
    options = {"header": True, "enforceSchema": False, "mode": "FAILFAST", "multiLine": True, "quote": '"',
               "escape": '"', "nullValue": "", "emptyValue": EMPTY_TEXT, "encoding": "UTF-8"}
    rows = reader.options(**options).csv(path)
    return rows.select(*[
        F.when(F.col(c) == EMPTY_TEXT, "").otherwise(F.col(c)).alias(c.lower()) for c in rows.columns
    ])


class ZoneIdError(ValueError):
    """A delivered zone lookup has ids that cannot identify its zones."""


def checked_zones(zones: DataFrame) -> DataFrame:
    """The lookup with integer ids; fails if an id is missing, repeated or no integer."""
    number = F.col("locationid").try_cast("int")
    rows, good, distinct = zones.agg(F.count(F.lit(1)), F.count(number), F.count_distinct(number)).first()
    if rows != distinct:
        raise ZoneIdError(f"zone lookup not loaded: {rows - good} ids missing or no integer, {good - distinct} repeated")
    return conform(zones.withColumn("locationid", number), schemas.ZONES)


def snapshot_micros(location: str) -> int:
    """When a snapshot folder was begun, in microseconds since 1970 (UTC)."""
    return int(location.rstrip("/").rsplit("/", 1)[-1].split("-")[1])


class TableStore:
    """Versioned warehouse tables under one root folder.

    Table names may contain a layer, as in ``dw_v2/fact_taxi_trips``, which
    keeps the two warehouse designs' tables of the same name apart.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def for_source(cls, spark: SparkSession, source_dir: str) -> "TableStore":
        """The store for warehouses built from one input folder.

        The base comes from ``spark.tripstar.warehouse.dir`` or else from
        ``spark.sql.warehouse.dir``; each input folder gets its own
        namespace so warehouses of different inputs never mix.
        """
        base = spark.conf.get(WAREHOUSE_CONF, None) or spark.conf.get("spark.sql.warehouse.dir")
        source = source_dir.rstrip("/")
        digest = hashlib.sha1(source.encode("utf-8")).hexdigest()[:10]
        tag = f"{os.path.basename(source) or 'root'}-{digest}"
        return cls(spark, f"{base.rstrip('/')}/tripstar/{tag}")

    def table_path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def new_location(self, name: str, kind: str = "snap") -> str:
        stamp = f"{time.time_ns() // 1000:017d}"
        return f"{self.table_path(name)}/{kind}-{stamp}-{uuid.uuid4().hex[:8]}"

    def _snapshots(self, name: str) -> list[str]:
        base = self.table_path(name)
        return [
            f"{base}/{child}"
            for child in list_children(self.spark, base)
            if child.startswith("snap-")
        ]

    def current_location(self, name: str) -> str | None:
        for location in reversed(self._snapshots(name)):
            if path_exists(self.spark, f"{location}/_SUCCESS"):
                return location
        return None

    def exists(self, name: str) -> bool:
        return self.current_location(name) is not None

    def read(self, name: str) -> DataFrame:
        location = self.current_location(name)
        if location is None:
            raise FileNotFoundError(f"table {name} has no committed snapshot under {self.root}")
        return self.spark.read.parquet(location)

    def stage(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> str:
        """Write ``df`` as an unpublished version; readers do not see it yet."""
        location = self.new_location(name, kind="stage")
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(location)
        return location

    def publish(self, name: str, staged: str) -> DataFrame:
        """Make a staged version the table's current one and return it."""
        location = staged.replace("/stage-", "/snap-")
        rename_path(self.spark, staged, location)
        return self.spark.read.parquet(location)

    def replace(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
        """Write ``df`` as the table's new version and return it read back."""
        return self.publish(name, self.stage(name, df, partition_by))

    def versions(self) -> DataFrame:
        """The stored versions of all tables, as a version log; times are UTC."""
        fs, root = _hadoop_fs(self.spark, self.root)
        found, folders = [], [root] if fs.exists(root) else []
        while folders:
            for status in fs.listStatus(folders.pop()):
                path = status.getPath()
                name = str(path.getName())
                if status.isDirectory() and name.startswith("snap-"):
                    done = fs.getFileStatus(_hadoop_fs(self.spark, f"{path.toString()}/_SUCCESS")[1]).getModificationTime()
                    table = path.getParent().toUri().getPath()[len(root.toUri().getPath()) + 1 :]
                    size = fs.getContentSummary(path).getLength()
                    found.append((snapshot_micros(name), table, snapshot_micros(name), 1000 * done, size))
                elif status.isDirectory() and "-" not in name and "=" not in name:
                    folders.append(path)
        log = self.spark.createDataFrame(found, "version_id long, table_name string, started long, committed long, size_bytes long")
        times = {name: F.timestamp_add("MICROSECOND", F.col(name), F.lit("1970-01-01").cast("timestamp_ntz")) for name in ("started", "committed")}
        return log.select(
            "version_id", "table_name", times["started"].alias("started_at"), times["committed"].alias("committed_at"),
            F.lit(None).cast("timestamp_ntz").alias("removed_at"), F.lit(None).cast("long").alias("row_count"), "size_bytes",
        )

    def stream_checkpoint(self, name: str) -> str:
        """Durable progress folder of a streaming job."""
        return f"{self.root}/_streams/{name}"


class PartitionedTable:
    """A table stored by the values of one column, whose partitions are replaced one by one.

    ``replace`` first writes the new rows aside, since they may come from the very
    partitions they replace, and then lets Spark overwrite just these partitions.
    """

    def __init__(self, store: TableStore, name: str, schema: T.StructType, by: str):
        self.store, self.name, self.schema, self.by = store, name, schema, by
        self.path = store.table_path(name)

    def exists(self) -> bool:
        return path_exists(self.store.spark, f"{self.path}/_SUCCESS")

    def within(self, values: list) -> Column:
        """Whether a row is in one of some partitions, null being a value like others."""
        return functools.reduce(lambda found, v: found | F.col(self.by).eqNullSafe(F.lit(v)), values, F.lit(False))

    def read(self, values: list | None = None) -> DataFrame:
        """The rows of some partitions, or of all."""
        spark = self.store.spark
        rows = spark.read.schema(self.schema).parquet(self.path) if self.exists() else spark.createDataFrame([], self.schema)
        rows = rows.select(*self.schema.names)
        return rows if values is None else rows.where(self.within(values))

    def replace(self, rows: DataFrame) -> list:
        """Replace the partitions that ``rows`` has rows in; returns their values."""
        staged = self.store.stage(f"{self.name}_staged", rows.select(*self.schema.names))
        staged = self.store.spark.read.schema(self.schema).parquet(staged)
        # Rebalancing gives each partition few files, and a very large one several tasks.
        writer = staged.hint("rebalance", F.col(self.by)).write.mode("overwrite").partitionBy(self.by)
        writer.option("partitionOverwriteMode", "dynamic").parquet(self.path)
        fs, done = _hadoop_fs(self.store.spark, f"{self.path}/_SUCCESS")  # which Spark leaves out in this mode
        fs.create(done, True).close()
        return [row[0] for row in staged.select(self.by).distinct().collect()]


LOAD_LOG_SCHEMA = "source_file string, delivery string, folder string, first_trip_id long, rows long, content string"


def _content_columns() -> list[Column]:
    """Row count and checksum of the twenty file columns, whatever the order of rows."""
    digest = F.xxhash64(*schemas.REQUIRED_FILE_COLUMNS).cast("decimal(20,0)")
    return [F.count(F.lit(1)).alias("rows"), F.sum(digest).alias("digest")]


def content_of(rows: DataFrame) -> str:
    """A digest of the rows' twenty file columns; equal for the same rows in any order."""
    return "{rows}-{digest}".format(**rows.agg(*_content_columns()).first().asDict())


class RawTripsTable:
    """The raw trips: base files read in place, plus a folder for each later load.

    A load counts once the load log names its folder, which happens last, so a
    load that stopped half way is invisible and is simply done again.  The log
    knows each load by its delivery (a digest of the files' paths, sizes and times)
    and by its content, so a new month under an old name is new and a file that
    was merely copied again is not.

    Each load reserves its range of keys before it writes, so loads that run at
    the same time get different ones.  When the base files change, their largest
    key is looked up once more.
    """

    def __init__(self, spark: SparkSession, base_paths: list[str], append_path: str):
        self.spark = spark
        self.base_paths = list(base_paths)
        self.append_path = append_path
        self.log_path = f"{append_path}_log"
        self.keys_path = f"{append_path}_keys"

    @classmethod
    def in_store(cls, store: TableStore, *base_paths: str) -> "RawTripsTable":
        return cls(store.spark, list(base_paths), store.table_path(APPENDED_TRIPS))

    def base(self) -> DataFrame:
        parts = [conform(self.spark.read.parquet(p), schemas.RAW_TRIPS) for p in self.base_paths]
        return functools.reduce(DataFrame.unionByName, parts, self.spark.createDataFrame([], schemas.RAW_TRIPS))

    def read_loads(self, folders: list[str]) -> DataFrame:
        """The rows of some loads, by their folders."""
        if not folders:
            return self.spark.createDataFrame([], schemas.RAW_TRIPS)
        return self.spark.read.schema(schemas.RAW_TRIPS).parquet(*folders)

    def read(self, source_file: str | None = None) -> DataFrame:
        """The base rows and those of all loads, or of one file's deliveries only."""
        folders = [r["folder"] for r in self.load_log() if r["folder"] and source_file in (None, r["source_file"])]
        trips = self.base().unionByName(self.read_loads(folders)) if folders else self.base()
        return with_flag_type(trips, self.flag_type())

    def load_log(self) -> list:
        """The log's rows, one per load; rows without a folder are about the base."""
        if not path_exists(self.spark, self.log_path):
            return []
        return self.spark.read.schema(LOAD_LOG_SCHEMA).parquet(self.log_path).collect()

    def _log(self, *entry) -> None:
        """Add a row to the log: a file of its own, moved there whole, so that loads can end at the same time."""
        name = uuid.uuid4().hex
        written = f"{self.log_path}_entries/{name}"
        self.spark.createDataFrame([entry], LOAD_LOG_SCHEMA).coalesce(1).write.parquet(written)
        fs, log = _hadoop_fs(self.spark, self.log_path)
        fs.mkdirs(log)
        part = next(child for child in list_children(self.spark, written) if child.startswith("part-"))
        rename_path(self.spark, f"{written}/{part}", f"{self.log_path}/entry-{name}.parquet")

    def flag_type(self) -> str | None:
        """The declared type of the store-and-forward flag, once it was set."""
        return "char(1)" if path_exists(self.spark, f"{self.append_path}_types/_SUCCESS") else None

    def set_single_character_flag(self) -> None:
        """From now on the flag is read as one character, and loads with a longer one fail."""
        if self.flag_type() is None:
            types = self.spark.createDataFrame([("store_and_fwd_flag", "char(1)")], "column_name string, data_type string")
            types.coalesce(1).write.mode("append").parquet(f"{self.append_path}_types")

    def next_trip_id(self) -> int:
        """A key above all that the base or any load has used or reserved (1 when empty)."""
        log, base = self.load_log(), input_fingerprint(self.spark, self.base_paths)
        if not any(r["folder"] is None and r["delivery"] == base for r in log):
            top = self.base().agg(F.max("trip_id")).first()[0]
            self._log(None, base, None, 1 if top is None else int(top) + 1, 0, None)
            log = self.load_log()
        return max([r["first_trip_id"] + r["rows"] for r in log] + [end for _, end, _ in self._reserved()])

    def _reserved(self) -> list[tuple[int, int, str]]:
        """First key, end and name of every reserved range."""
        names = [name.split("-") for name in list_children(self.spark, self.keys_path) if name.count("-") == 2]
        return [(int(first), int(end), token) for first, end, token in names]

    def reserve_keys(self, rows: int) -> int:
        """The first of ``rows`` keys that no other load gets.

        A range is an empty file whose name holds it.  Whoever then finds that another
        range overlaps their own leaves it unused and takes a later one, so at most
        one of two loads keeps it.
        """
        while True:
            first, token = self.next_trip_id(), uuid.uuid4().hex
            fs, path = _hadoop_fs(self.spark, f"{self.keys_path}/{first}-{first + rows}-{token}")
            fs.create(path, False).close()
            if all(end <= first or start >= first + rows or other == token for start, end, other in self._reserved()):
                return first
            time.sleep(random.random())

    def load_of(self, source_file: str, delivery: str) -> str | None:
        """The folder of a delivery's load, or None if it was not loaded."""
        for row in self.load_log():
            if row["folder"] and (row["source_file"], row["delivery"]) == (source_file, delivery):
                return row["folder"]
        return None

    def contents_of(self, source_file: str) -> dict[str, str]:
        """The folder of each load of a file name, by the digest of its content."""
        return {r["content"]: r["folder"] for r in self.load_log() if r["folder"] and r["source_file"] == source_file}

    def append(self, df: DataFrame, source_file: str, delivery: str, first_trip_id: int) -> str:
        """Write one load to a new folder, then name it in the log; returns the folder."""
        folder = f"{self.append_path}/load-{time.time_ns() // 1000:017d}-{uuid.uuid4().hex[:8]}"
        rows = conform(df, schemas.RAW_TRIPS)
        if self.flag_type() is not None:
            flag = F.col("store_and_fwd_flag")
            longer = F.concat(F.lit("store_and_fwd_flag takes one character, not "), flag)
            rows = rows.withColumn("store_and_fwd_flag", F.when(F.char_length(flag) != 1, F.raise_error(longer)).otherwise(flag))
        written = Observation()
        rows.observe(written, *_content_columns()).write.parquet(folder)
        content = "{rows}-{digest}".format(**written.get)
        self._log(source_file, delivery, folder, first_trip_id, written.get["rows"], content)
        return folder
