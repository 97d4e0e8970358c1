"""Common file source, checkpoint and trigger setup for the streaming jobs."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from stallbook.sources.files import escape_glob
from stallbook.sources.tables import table_path
from stallbook.sources.workspace import new_temp_path

_FILE_DDL = "path string, modificationTime timestamp, length long, content binary"


@dataclass
class StreamRun:
    """One run of a streaming job that reads tables in ``source`` and writes to ``output``.

    The checkpoint is also stored in ``output``, so rerunning with the same folder resumes where the
    last run stopped. A run processes the available data and exits, unless ``every`` sets a trigger
    interval (e.g. "1 minute"). ``files_per_batch`` limits the size of a micro-batch.
    """

    spark: SparkSession
    source: str
    output: str | None = None
    every: str | None = None
    files_per_batch: int | None = None

    def __post_init__(self):
        self.output = self.output or new_temp_path(self.spark, "stream")

    def read(self, table: str, ddl: str) -> DataFrame:
        """Read a Parquet table as a stream."""
        # Use a glob so that the path can be either a single file or a folder of incoming files.
        pattern = table_path(escape_glob(str(self.source)), f"{{{table}}}")
        return self._reader().schema(ddl).parquet(pattern)

    def listing(self) -> DataFrame:
        """Stream the path, size and modification time of each new file under the source folder."""
        reader = self._reader().format("binaryFile").schema(_FILE_DDL)
        # An upload can be renamed after it is listed; it is then picked up under its new name.
        reader = reader.options(recursiveFileLookup=True, ignoreMissingFiles=True)
        return reader.load(escape_glob(str(self.source))).drop("content")

    def execute(self, writer: DataStreamWriter) -> None:
        """Process all available data, or run until stopped if a trigger interval is set."""
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        writer = writer.option("checkpointLocation", f"{self.output}/_checkpoint")
        query = writer.trigger(**trigger).start()
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def _reader(self) -> DataStreamReader:
        # Accept files of any age, since a late-arriving file can have an old modification time.
        reader = self.spark.readStream.option("maxFileAge", "36500d")
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader
