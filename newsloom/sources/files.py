"""Small JSON records and folder listings on any Hadoop file system."""

import json
import re
import uuid

from pyspark.sql import SparkSession

# Writer options that suppress _SUCCESS markers and, on mounted file systems, .crc checksum files.
# Parquet pages and Snappy-compressed Avro blocks already include their own checksums.
NO_SIDECAR_FILES = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}

_RECORD_FILE = "record.json"


class SharedFolder:
    """A folder on the cluster's shared storage. Names are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._jvm = spark._jvm
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _at(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def has_record(self, name: str) -> bool:
        return self._fs.exists(self._at(f"{name}/{_RECORD_FILE}"))

    def read_record(self, name: str) -> dict:
        stream = self._fs.open(self._at(f"{name}/{_RECORD_FILE}"))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def publish_record(self, name: str, record: dict) -> dict:
        """Write ``record`` if ``name`` doesn't exist, and return the record stored under that name.

        The record is written to a unique staging folder, which is then renamed. A rename never
        replaces a non-empty folder, so exactly one concurrent writer succeeds and readers never
        see a partial record.
        """
        if not self.has_record(name):
            staging_dir = f"{name}.draft-{uuid.uuid4().hex}"
            stream = self._fs.create(self._at(f"{staging_dir}/{_RECORD_FILE}"))
            try:
                stream.write(json.dumps(record).encode())
            finally:
                stream.close()
            self._fs.rename(self._at(staging_dir), self._at(name))
        return self.read_record(name)

    def matching(self, pattern: str) -> list[str]:
        """Return the names matching a glob pattern, fetched from the JVM as a single string."""
        escaped_root = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", self.path)
        statuses = self._fs.globStatus(self._hadoop_path(f"{escaped_root}/{pattern}"))
        if not statuses:
            return []
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        joined_paths = (
            getattr(self._jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
        )
        depth = pattern.count("/") + 1
        return ["/".join(path.split("/")[-depth:]) for path in joined_paths.split("\0")]

    def subfolder(self, name: str) -> str:
        """Return the path of a subfolder, creating it if it doesn't exist."""
        self._fs.mkdirs(self._at(name))
        return f"{self.path}/{name}"

    def temporary_subfolder(self, prefix: str) -> str:
        """Create a uniquely named subfolder that is deleted when the application exits."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        path = self.subfolder(name)
        self._fs.deleteOnExit(self._at(name))
        return path
