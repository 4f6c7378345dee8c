"""External tables accessed through Spark connectors available on the classpath."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SETTING_PREFIX = "spark.tripmill.external"

# Indexes that let a document database serve trip lookups without a full scan.
TRIP_INDEXES = (("city",), ("date",), ("hour",), ("timestamp",), ("city", "date"))


@dataclass(frozen=True)
class ExternalTable:
    """The connector format and options for an external table. Options may contain credentials."""

    format: str
    options: Mapping[str, str] = field(repr=False)

    @classmethod
    def mongodb(cls, uri: str, database: str, collection: str) -> "ExternalTable":
        """Configure access to a collection through the MongoDB Spark connector."""
        return cls(
            "mongodb",
            {"connection.uri": uri, "database": database, "collection": collection},
        )

    @classmethod
    def cassandra(cls, keyspace: str, table: str) -> "ExternalTable":
        """Configure access to an existing Cassandra table. Count columns must be `bigint`, not `counter`."""
        options = {"keyspace": keyspace, "table": table, "confirm.truncate": "true"}
        return cls("org.apache.spark.sql.cassandra", options)

    @classmethod
    def from_settings(cls, spark: SparkSession, name: str) -> "ExternalTable | None":
        """The table that `spark.tripmill.external.NAME.format` and its sibling settings describe, if set."""
        prefix = f"{SETTING_PREFIX}.{name}."
        settings = spark.conf.getAll.items()
        options = {
            key.removeprefix(prefix): value
            for key, value in settings
            if key.startswith(prefix)
        }
        return cls(options.pop("format"), options) if "format" in options else None

    @property
    def indexes(self) -> tuple[tuple[str, ...], ...]:
        """The indexes that `index_trips` creates. Empty unless this is a MongoDB collection."""
        return TRIP_INDEXES if self.format == "mongodb" else ()

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """Read a schemaless source, such as a document collection, with an explicit schema."""
        return (
            spark.read.format(self.format).schema(schema).options(**self.options).load()
        )

    def write(self, df: DataFrame, mode: str = "overwrite") -> None:
        """Overwrite the table with `df`, or append to it if `mode` is 'append'."""
        df.write.format(self.format).mode(mode).options(**self.options).save()

    def index_trips(self) -> bool:
        """Create `TRIP_INDEXES` and return True for MongoDB (requires pymongo); otherwise return False."""
        if not self.indexes:
            return False
        try:
            from pymongo import MongoClient
        except ImportError as error:
            raise RuntimeError(
                "creating indexes needs pymongo: install tripmill[mongodb]"
            ) from error
        with MongoClient(self.options["connection.uri"]) as client:
            collection = client[self.options["database"]][self.options["collection"]]
            for columns in self.indexes:
                collection.create_index([(column, 1) for column in columns])
        return True
