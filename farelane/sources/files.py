"""File system operations that Spark's readers and writers don't provide."""

import re
from urllib.parse import unquote

import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession

# File streams skip files older than maxFileAge. Late-arriving exports can be any age, so effectively disable the limit.
UNLIMITED_FILE_AGE = "1000000d"

_GLOB_CHARACTERS = re.compile(r"[\\*?\[\]{}]")
# Maps Hadoop URI schemes to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
# Connecting to an object store takes longer than reading a small file from it, so connections are cached.
_FILE_SYSTEM_CACHE: dict[str, tuple[pyarrow.fs.FileSystem, str]] = {}


def escape_glob(path: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return _GLOB_CHARACTERS.sub(r"\\\g<0>", path)


def list_files(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """List non-empty files under ``folder`` as ``path``, ``length`` and ``content``. Content is only read if used."""
    return spark.read.load(
        folder, format="binaryFile", pathGlobFilter=pattern, recursiveFileLookup=True
    )


def list_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``path`` of every file under ``folder``. Uses Spark's listing because a scan skips empty files."""
    paths = [unquote(uri) for uri in list_files(spark, folder).inputFiles()]
    return spark.createDataFrame(
        pyarrow.table({"path": pyarrow.array(paths, pyarrow.string())})
    )


def read_file_stream(
    spark: SparkSession, folder: str, pattern: str, files_per_batch: int
) -> DataFrame:
    """Stream files as they arrive, with the same schema as `list_files`."""
    return (
        spark.readStream.format("binaryFile")
        .schema(
            "path string, modificationTime timestamp, length bigint, content binary"
        )
        .options(pathGlobFilter=pattern, recursiveFileLookup=True)
        .options(maxFilesPerTrigger=files_per_batch, maxFileAge=UNLIMITED_FILE_AGE)
        .load(folder)
    )


def resolve_arrow_file_system(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a Hadoop path to an Arrow file system and path, so that tasks can read byte ranges."""
    scheme, authority, uri_path = re.fullmatch(
        r"(?:(\w+):)?(?://([^/]*))?(.*)", path, re.DOTALL
    ).groups()
    if scheme in (None, "file"):
        return pyarrow.fs.LocalFileSystem(), uri_path
    base_uri = f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority or ''}/"
    if base_uri not in _FILE_SYSTEM_CACHE:
        _FILE_SYSTEM_CACHE[base_uri] = pyarrow.fs.FileSystem.from_uri(base_uri)
    file_system, root = _FILE_SYSTEM_CACHE[base_uri]
    return file_system, root.rstrip("/") + uri_path


class Folder:
    """A folder on any file system accessible to the session. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_of = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._file_system = self._path_of(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self._location = self._file_system.makeQualified(self._path_of(path))
        self.path: str = self._location.toString()

    def names(self) -> list[str]:
        """Return the sorted names of this folder's files and subfolders, non-recursively."""
        if not self._file_system.exists(self._location):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._file_system.listStatus(self._location)
        )

    def holds(self, relative_path: str) -> bool:
        return self._file_system.exists(self._path_of(self._location, relative_path))

    def move(self, names: list[str], target: "Folder") -> None:
        """Move the named entries into another folder on the same file system."""
        self._file_system.mkdirs(target._location)
        for name in names:
            if not self._file_system.rename(
                self._path_of(self._location, name),
                self._path_of(target._location, name),
            ):
                raise OSError(f"Can't move {name} from {self.path} to {target.path}")
