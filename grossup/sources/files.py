"""Directory listings and small-file I/O through the same Hadoop file systems that hold the tables."""

import csv
import io
import json
from typing import Any

from pyspark.sql import SparkSession

from grossup.errors import DataError
from grossup.functions.sql import Scalar


class Location:
    """A file or directory on local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    def __str__(self) -> str:
        return self.path

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    def partition(self, column: str, value: Scalar) -> "Location":
        """Return the partition directory that Spark writes to for rows where ``column`` equals ``value``."""
        catalog_utils = getattr(
            self.spark._jvm,
            "org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils",
        )
        value_str = (
            value if value is None or isinstance(value, str) else json.dumps(value)
        )
        return self / catalog_utils.getPartitionPathString(column, value_str)

    def exists(self) -> bool:
        file_system, path = self.resolve()
        return file_system.exists(path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        file_system, path = self.resolve()
        return file_system.getContentSummary(path).getLength()

    def has_content(self) -> bool:
        return self.exists() and self.size() > 0

    def stamp(self) -> str | None:
        """Return a change-detection fingerprint based on file count, size and modification times.

        A directory is fingerprinted from a recursive listing of its data files, because its own modification
        time misses nested changes and does not exist on an object store.
        """
        file_system, path = self.resolve()
        if not file_system.exists(path):
            return None
        status = file_system.getFileStatus(path)
        if status.isFile():
            return f"1 files, {status.getLen()} bytes, changed at {status.getModificationTime()}"
        files_df = self.spark.read.load(
            self.path, "binaryFile", recursiveFileLookup=True
        )
        stats_df = files_df.selectExpr(
            "count(*)",
            "sum(length)",
            "hex(bit_xor(xxhash64(path, length, modificationTime)))",
        )
        file_count, total_bytes, digest = stats_df.first()
        return f"{file_count} files, {total_bytes or 0} bytes, listing {digest}"

    def children(self) -> list[str]:
        file_system, path = self.resolve()
        return (
            [child.getPath().getName() for child in file_system.listStatus(path)]
            if file_system.exists(path)
            else []
        )

    def last_number(self, prefix: str) -> int:
        """Return the highest numeric suffix among children named ``<prefix><number>``, or 0 if there are none."""
        suffixes = (
            name.removeprefix(prefix)
            for name in self.children()
            if name.startswith(prefix)
        )
        return max((int(suffix) for suffix in suffixes if suffix.isdigit()), default=0)

    def move_to(self, target: "Location") -> None:
        """Rename this path to ``target``, which must not exist yet."""
        (file_system, path), (_, target_path) = self.resolve(), target.resolve()
        file_system.mkdirs(target_path.getParent())
        if file_system.exists(target_path) or not file_system.rename(path, target_path):
            raise OSError(f"cannot move {self} to {target}")

    def make_folder(self) -> None:
        file_system, path = self.resolve()
        file_system.mkdirs(path)

    def write_json(self, payload: Any) -> None:
        """Write ``payload`` to a new JSON file. Fails if the file already exists."""
        file_system, path = self.resolve()
        stream = file_system.create(path, False)
        try:
            stream.write(json.dumps(payload, default=str).encode())
        finally:
            stream.close()

    def read_json(self) -> Any:
        """Return the parsed JSON, or ``None`` if the file is missing or malformed, as after an interrupted write."""
        try:
            return json.loads(self.read_text()) if self.exists() else None
        except json.JSONDecodeError:
            return None

    def read_records(self, *required_columns: str) -> list[dict[str, str]]:
        """Read a small, manually maintained CSV file. Every record must have values for ``required_columns``."""
        records = list(csv.DictReader(io.StringIO(self.read_text(), newline="")))
        if missing := [
            name
            for name in required_columns
            if not all(record.get(name) for record in records)
        ]:
            raise DataError(f"{self} has lines without {', '.join(missing)}")
        return records

    def read_text(self) -> str:
        """Read a small text file, which must exist."""
        if not self.exists():
            raise DataError(f"{self} does not exist")
        file_system, path = self.resolve()
        stream = file_system.open(path)
        try:
            return stream.readAllBytes().decode("utf-8-sig")
        finally:
            stream.close()

    def resolve(self) -> tuple[Any, Any]:
        """Return the Hadoop ``FileSystem`` and ``Path`` objects for this location."""
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path
