"""Document collections backed by MongoDB or, as a fallback, a Parquet directory."""

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tickloom.sinks.tables import PartitionedTable, Partitioning, overwrite


@dataclass(frozen=True)
class FolderCollection:
    """A collection stored as Parquet, which preserves nesting, nulls, NaN and infinities.

    Write to a given directory with only one of `replace`, `upsert` or `appender`.
    """

    path: str

    def read(self, spark: SparkSession, schema: str) -> DataFrame:
        columns = spark.read.schema(schema).parquet().columns
        return spark.read.schema(schema).parquet(self.path).select(*columns)

    def replace(self, documents: DataFrame) -> None:
        overwrite(documents, self.path)

    def upsert(
        self, documents: DataFrame, id_column: str, partitioning: Partitioning
    ) -> None:
        """Upsert documents by ID. The ID must determine a document's partition."""
        PartitionedTable.like(documents, self.path, partitioning).upsert(
            documents, [id_column]
        )

    def appender(self, documents: DataFrame, id_expr: Column) -> DataStreamWriter:
        """Return a stream writer that appends exactly once, using the file sink's metadata log."""
        return documents.writeStream.format("parquet").option("path", self.path)


@dataclass(frozen=True)
class DatabaseCollection:
    """A MongoDB collection. Requires the `mongodb` connector on the classpath."""

    uri: str = field(repr=False)
    database: str
    name: str

    def options(self) -> dict[str, str]:
        return {
            "connection.uri": self.uri,
            "database": self.database,
            "collection": self.name,
        }

    def read(self, spark: SparkSession, schema: str) -> DataFrame:
        return spark.read.load(format="mongodb", schema=schema, **self.options())

    def replace(self, documents: DataFrame) -> None:
        documents.write.save(format="mongodb", mode="overwrite", **self.options())

    def upsert(
        self, documents: DataFrame, id_column: str, partitioning: Partitioning
    ) -> None:
        """Upsert documents by ID. `partitioning` is ignored, as the database manages the layout."""
        documents_with_id = documents.withColumn("_id", F.col(id_column))
        documents_with_id.write.save(format="mongodb", mode="append", **self.options())

    def appender(self, documents: DataFrame, id_expr: Column) -> DataStreamWriter:
        """Return an idempotent stream writer: replayed documents overwrite the same IDs."""
        documents_with_id = documents.withColumn("_id", id_expr)
        return documents_with_id.writeStream.format("mongodb").options(**self.options())


Collection = FolderCollection | DatabaseCollection
