"""Shared scratch space for intermediate tables and binary files.

Executors may be lost at any time, so nothing that a later stage needs stays
on one machine: intermediate tables are written as Parquet, and binary files
through ``pyarrow.fs``, below the folder that ``spark.checkpoint.dir`` names.
Files of one job live in a new folder ``<name>-<random>``; they can be deleted
once the job's results are written.
"""

from __future__ import annotations

import tempfile
import uuid

from pyarrow import fs as pafs
from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The folder that the driver and every executor can read and write."""
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    folder = tempfile.mkdtemp(prefix="tripstar-")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def new_folder(spark: SparkSession, name: str) -> str:
    """An unused folder for one job's files, on shared storage."""
    return f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to shared storage and read back, which cuts its lineage."""
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def file_system(uri: str) -> tuple[pafs.FileSystem, str]:
    """The file system of a path or URI, and the path within it."""
    if uri.startswith("file:"):
        uri = "/" + uri[5:].lstrip("/")
    return pafs.FileSystem.from_uri(uri)


class WholeFile:
    """A file that appears under its name only once it is complete.

    Bytes go to a name of this attempt's own; ``publish`` moves it.  A task that
    runs twice writes the same bytes, so whichever attempt ends last may win.
    """

    def __init__(self, uri: str):
        self.fs, self.path = file_system(uri)
        self.fs.create_dir(self.path.rpartition("/")[0], recursive=True)
        self.part = f"{self.path}.{uuid.uuid4().hex}.part"
        self.stream = self.fs.open_output_stream(self.part, compression=None)
        self.write = self.stream.write

    def publish(self) -> None:
        self.stream.close()
        try:
            self.fs.move(self.part, self.path)
        except OSError:
            if self.fs.get_file_info(self.path).type != pafs.FileType.File:
                raise
            self.fs.delete_file(self.part)  # another attempt has published the same bytes


def write_file(uri: str, content: bytes) -> None:
    file = WholeFile(uri)
    file.write(content)
    file.publish()


def read_file(uri: str) -> bytes:
    fs, path = file_system(uri)
    with fs.open_input_stream(path, compression=None) as stream:
        return stream.read()
