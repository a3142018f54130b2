"""Ridership CSV exports. The file name identifies the dataset: ``total-ridership.csv``, ``paid-ridership-0007.csv``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import substring_index

from farelane.sources.csv_files import CsvField, file_name, load_csv

# Export schema: maps each CSV header to its column name and data type.
EXPORT_FIELDS = (
    CsvField("route_id", "route_id", "string"),
    CsvField("date", "service_date", "string"),
    CsvField("riders", "riders", "bigint"),
    CsvField("is_fare_free", "is_fare_free", "int"),
)


def with_dataset(records: DataFrame) -> DataFrame:
    """Add a ``dataset`` column containing the source file name up to its first dash."""
    return records.withColumn("dataset", substring_index(file_name(), "-", 1))


def load_exports(spark: SparkSession, source_dir: str, rejects_path: str) -> DataFrame:
    """Load all valid export records with their ``file`` and ``dataset``. Write invalid ones to ``rejects_path``."""
    return with_dataset(load_csv(spark, source_dir, EXPORT_FIELDS, rejects_path))
