"""Basic file operations for any Hadoop-compatible file system."""

from pyspark.sql import SparkSession


class Folder:
    """A folder on HDFS, an object store or a local disk. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self.file_system = self.hadoop_path.getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def full_path(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self.file_system.makeQualified(self.hadoop_path).toString()

    def exists(self) -> bool:
        """Return whether this path is an existing directory (False for a regular file)."""
        return self.file_system.isDirectory(self.hadoop_path)

    def names(self) -> list[str]:
        """Return the sorted names of the folder's direct children."""
        if not self.exists():
            return []
        statuses = self.file_system.listStatus(self.hadoop_path)
        return sorted(status.getPath().getName() for status in statuses)

    def size(self) -> int:
        """Return the total size in bytes of all files at or under this path or glob pattern."""
        statuses = self.file_system.globStatus(self.hadoop_path) or []
        return sum(
            self.file_system.getContentSummary(s.getPath()).getLength()
            for s in statuses
        )

    def fingerprint(self) -> str:
        """Return a digest of every file's path, length and modification time, recursively."""
        files = self.spark.read.load(self.path, "binaryFile", recursiveFileLookup=True)
        n_files, digest = files.selectExpr(
            "count(*)", "hex(bit_xor(xxhash64(path, length, modificationTime)))"
        ).first()
        return f"{self.path}: {n_files} files, {digest}"

    def read_text(self, name: str) -> str | None:
        """Return the contents of a small file in this folder, or None if it does not exist."""
        file_path = self.hadoop_path.suffix(f"/{name}")
        if not self.file_system.exists(file_path):
            return None
        stream = self.file_system.open(file_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Atomically create a small text file in this folder."""
        temp_path = self.hadoop_path.suffix(f"/{name}.draft")
        stream = self.file_system.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if not self.file_system.rename(temp_path, self.hadoop_path.suffix(f"/{name}")):
            raise OSError(f"could not create {self.path}/{name}")
