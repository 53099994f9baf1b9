"""File formats, readers and control file utilities for Hadoop-compatible storage."""

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

# Default maximum bytes per micro-batch for file streams.
BATCH_BYTES = 2 * 1024**3


@dataclass(frozen=True)
class FileFormat:
    """A Spark data source and its write options."""

    source: str
    options: Mapping[str, str] = field(default_factory=dict, hash=False)


PARQUET = FileFormat("parquet")

# Arbitrary text written byte for byte, one value per line. Spark names these files *.txt.
VERBATIM_LINES = FileFormat("text", {"lineSep": "\n"})

# Spark-serialized JSON in *.json files, as lake consumers expect. Only the CSV source supports a
# custom extension. The serialized JSON contains no control characters, so it is never quoted.
JSON_LINES = FileFormat(
    "csv",
    {
        "extension": "json",
        "encoding": "UTF-8",
        "lineSep": "\n",
        "sep": "\x01",
        "quote": "",
        "escapeQuotes": "false",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
)


def read_lines(
    reader: DataFrameReader, paths: list[str], columns: Sequence[str]
) -> DataFrame:
    """Read partitioned text files as string `columns`: the line, then the partition columns."""
    inferred_df = reader.text(paths, lineSep="\n")
    if columns[-1] not in inferred_df.columns:
        # With no files, Spark infers no partition columns, and the text source rejects extra ones.
        return inferred_df.select([col("value").alias(name) for name in columns])
    schema = ", ".join(
        f"{name} string" for name in (columns[0], *inferred_df.columns[1:])
    )
    return reader.schema(schema).text(paths, lineSep="\n").select(*columns)


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    batch_bytes: int = BATCH_BYTES,
    delivered: bool = True,
) -> DataFrame:
    """Stream a Parquet file or folder. If `delivered` is false, the source matches no files."""
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", batch_bytes)
    # File streams accept a folder or a glob pattern, but not a single file path.
    folder, separator, name = path.rpartition("/")
    pattern = (
        f"{folder}{separator}{{{name}}}" if Location(spark, path).is_file() else path
    )
    return reader.parquet(pattern, pathGlobFilter="*" if delivered else "_undelivered")


class Location:
    """A file or folder accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._spark = spark
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._system = self._hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self._spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._system.exists(self._hadoop_path)

    def is_file(self) -> bool:
        return self._system.isFile(self._hadoop_path)

    def size(self) -> int:
        """Return the size in bytes, summed recursively for a folder."""
        return self._system.getContentSummary(self._hadoop_path).getLength()

    def absolute(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._system.makeQualified(self._hadoop_path).toString()

    def depth(self) -> int:
        """Return the number of components in the absolute path."""
        return self._system.makeQualified(self._hadoop_path).depth()

    def names(self) -> list[str]:
        """List the folder's non-hidden entries, or return an empty list if it does not exist."""
        if not self.exists():
            return []
        names = (
            entry.getPath().getName()
            for entry in self._system.listStatus(self._hadoop_path)
        )
        return sorted(name for name in names if not name.startswith("."))

    def make_folder(self) -> None:
        self._system.mkdirs(self._hadoop_path)

    def read_text(self) -> str:
        stream = self._system.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        """Atomically write `text` to the file, which must not already exist."""
        temp_file = Location(
            self._spark, f"{self.path.rpartition('/')[0]}/.{uuid.uuid4().hex}"
        )
        stream = self._system.create(temp_file._hadoop_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        temp_file.move_to(self)

    def move_to(self, target: "Location") -> None:
        """Rename the file or folder to `target`, which must not already exist."""
        if target.exists() or not self._system.rename(
            self._hadoop_path, target._hadoop_path
        ):
            raise FileExistsError(target.path)

    def remove(self) -> None:
        self._system.delete(self._hadoop_path, True)
