"""List and read delivered files, identified by their paths relative to the landing folder."""

import re
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from laurelink.errors import SourceContractError
from laurelink.session import create_literal_df
from laurelink.sources.files import Folder

_GLOB_METACHARS = re.compile(r"[*?\[\]{}\\]")
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)


class FileTree:
    """A set of input files: a folder (searched recursively), a glob pattern or a single file.

    File names are relative to that folder, or to the last folder before the first wildcard, so
    ``monday/tracks.csv`` and ``tuesday/tracks.csv`` are distinct. As usual in Spark, names starting
    with a dot or an underscore are ignored, so an upload can stay hidden until it is complete.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self._path = spark, str(path)
        source = Folder(spark, path)
        if source.exists():
            self._pattern = _escape_glob(source.uri())
            self.root = (
                source
                if source.is_folder()
                else Folder(spark, source.uri().rpartition("/")[0])
            )
        elif wildcard := _GLOB_METACHARS.search(source.uri()):
            self._pattern = source.uri()
            self.root = Folder(
                spark, self._pattern[: wildcard.start()].rpartition("/")[0]
            )
        else:
            raise SourceContractError(f"{path} does not exist")

    def lines(self, names: Sequence[str] | None = None) -> DataFrame:
        """Read all files, or only the named ones, as text. Line feed is the only line separator."""
        paths = (
            [self._pattern]
            if names is None
            else [_escape_glob(f"{self.root.path}/{name}") for name in names]
        )
        return self._scan("text", paths, lineSep="\n")

    def file_name(self, uri_column: str = "_metadata.file_path") -> Column:
        """Return the root-relative file name for the URI in ``uri_column``, by default the row's source file."""
        relative_path = F.regexp_replace(
            uri_column, rf"^[^/]*+(?://[^/]*+)?(?:/[^/]++){{{self.root.depth()}}}/", ""
        )
        return F.url_decode(F.replace(relative_path, F.lit("+"), F.lit("%2B"))).alias(
            "file_name"
        )

    def listing(self, scan: DataFrame) -> DataFrame:
        """Return the ``file_name`` of every input file of a scan, including empty files, which produce no rows."""
        file_uris = create_literal_df(
            self.spark, [(uri,) for uri in scan.inputFiles()], "address string"
        )
        return file_uris.select(self.file_name("address"))

    def empty_files(self) -> DataFrame:
        """Return the ``file_name`` of every zero-byte file without reading any file contents."""
        scan = self._scan("binaryFile", [self._pattern])
        return self.listing(scan).join(
            scan.where("length > 0").select(self.file_name()), "file_name", "left_anti"
        )

    def arrivals(self, **options: object) -> DataFrame:
        """Stream the ``file_name`` of each new file. An empty file triggers a micro-batch but may produce no row."""
        reader = self.spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
        return (
            reader.options(recursiveFileLookup=True, **options)
            .load(self._pattern)
            .select(self.file_name())
        )

    def _scan(self, file_format: str, paths: list[str], **options: str) -> DataFrame:
        try:
            return self.spark.read.load(
                paths, file_format, recursiveFileLookup=True, **options
            )
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            raise SourceContractError(
                f"cannot read {self._path}: {error.getMessage()}"
            ) from error


def _escape_glob(path: str) -> str:
    return _GLOB_METACHARS.sub(r"\\\g<0>", path)
