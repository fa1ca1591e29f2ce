"""Hadoop FileSystem helpers for operations that Spark's readers and writers do not provide."""

import re
import uuid
from contextlib import closing

from pyspark.sql import DataFrame, SparkSession

_URIS_PER_TASK = 20_000


def _get_jvm_class(spark: SparkSession, class_name: str):
    return getattr(spark._jvm, class_name)


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = _get_jvm_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def depth(spark: SparkSession, path: str) -> int:
    """Return the number of components in the absolute form of ``path``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).depth()


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files in a directory."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def list_input_files(df: DataFrame) -> DataFrame:
    """Return ``df.inputFiles()`` as a ``uri`` column, avoiding a Py4J round trip per file."""
    spark = df.sparkSession
    array_seq_class = _get_jvm_class(spark, "scala.collection.immutable.ArraySeq")
    uris = array_seq_class.unsafeWrapArray(df._jdf.inputFiles())
    encoder = _get_jvm_class(spark, "org.apache.spark.sql.Encoders").STRING()
    uri_rdd = spark._jsc.sc().parallelize(
        uris, uris.size() // _URIS_PER_TASK + 1, encoder.clsTag()
    )
    return DataFrame(
        spark._jsparkSession.createDataset(uri_rdd, encoder).toDF(), spark
    ).toDF("uri")


def get_modification_times(
    spark: SparkSession, folder: str, uris: list[str]
) -> list[int]:
    """Return modification times in epoch seconds for file URIs that Spark listed in ``folder``."""
    fs, _ = _get_filesystem_and_path(spark, folder)
    path_class = _get_jvm_class(spark, "org.apache.hadoop.fs.Path")
    uri_class = _get_jvm_class(spark, "java.net.URI")
    return [
        fs.getFileStatus(path_class(uri_class(uri))).getModificationTime() // 1_000
        for uri in uris
    ]


def literal(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"([*?\[\]{}\\])", r"\\\1", path)


def find(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob ``pattern``, relative to ``folder``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, f"{literal(folder)}/{pattern}")
    paths = _get_jvm_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        fs.globStatus(hadoop_path)
    )
    # Join the paths into one string in the JVM to fetch them in a single Py4J call.
    listing = (
        _get_jvm_class(spark, "scala.Predef").genericWrapArray(paths).mkString("\n")
        if paths
        else ""
    )
    pattern_depth = pattern.count("/") + 1
    return sorted(
        "/".join(path.split("/")[-pattern_depth:]) for path in listing.splitlines()
    )


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file by writing to a temporary path and renaming it."""
    temp_path = f"{path.rpartition('/')[0]}/_{uuid.uuid4().hex}"
    fs, hadoop_path = _get_filesystem_and_path(spark, temp_path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(bytearray(text.encode()))
    move(spark, temp_path, path)


def move(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or directory. The destination must not already exist."""
    (fs, source), (_, target) = _get_filesystem_and_path(
        spark, path
    ), _get_filesystem_and_path(spark, new_path)
    if fs.exists(target) or not fs.rename(source, target):
        raise OSError(f"Could not move {path} to {new_path}")


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def make_temporary_folder(spark: SparkSession, path: str) -> None:
    """Create a directory that is deleted when the application exits. It must not already exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)


class CreatedPaths:
    """Tracks the files and directories created by this run and restricts deletion to them."""

    def __init__(self):
        self._paths: set[str] = set()

    def add(self, path: str) -> None:
        self._paths.add(path)

    def __contains__(self, path: str) -> bool:
        return bool(path) and (path in self._paths or path.rpartition("/")[0] in self)

    def remove(self, spark: SparkSession, path: str) -> int:
        """Delete ``path`` if this run created it, and return the number of bytes freed."""
        if path not in self:
            return 0
        bytes_freed = size(spark, path)
        fs, hadoop_path = _get_filesystem_and_path(spark, path)
        if not fs.delete(hadoop_path, True):
            raise OSError(f"Could not remove {path}")
        self._paths.discard(path)
        return bytes_freed
