"""Read the raw input tables of the telemetry system: a folder of Parquet files, or a Kafka cluster for the message tables.

Every job takes the place of its tables. Given ``kafka://broker:9092`` it
reads its messages from their topics, which needs the Kafka connector on the
classpath.
"""

from pyspark.sql import DataFrame, SparkSession

from hostwatch import config
from hostwatch.sources.topics import read_topic

# Tables a telemetry deployment lands, one Parquet dataset each.
TABLES = ("metric_msgs", "access_msgs", "alert_msgs", "access_lines", "sensor_lines",
          "collector_records", "metrics_current")


# Topics that hold the messages of a table.
TOPICS = {"metric_msgs": config.METRICS_TOPIC, "access_msgs": config.ACCESS_TOPIC, "alert_msgs": config.ALERT_TOPIC}
_KAFKA = "kafka://"


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` inside ``tables_dir``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Batch read of table ``name``; projections and filters reach the Parquet scan."""
    if tables_dir.startswith(_KAFKA) and name in TOPICS:
        return read_topic(spark, tables_dir.removeprefix(_KAFKA), TOPICS[name], stream=False)
    return spark.read.parquet(table_path(tables_dir, name))


def stream_table(spark: SparkSession, tables_dir: str, name: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """Table ``name`` as a stream of the files it consists of.

    A table stored as one file is streamed through its folder with a file
    name filter, since a file stream source watches folders. A topic is read
    from its first message on.
    """
    if tables_dir.startswith(_KAFKA) and name in TOPICS:
        return read_topic(spark, tables_dir.removeprefix(_KAFKA), TOPICS[name], startingOffsets="earliest")
    from hostwatch.sinks import fs

    path = table_path(tables_dir, name)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fs.is_dir(spark, path):
        return reader.parquet(path)
    folder, _, base = path.rpartition("/")
    return reader.option("pathGlobFilter", base).parquet(folder)
