"""The alert store as a table in which few files answer a lookup.

Alerts are laid out by the first characters of their transaction id and sorted by
key. A lookup by key or by its beginning opens only the folders that can hold it;
inside them, statistics and Bloom filters of the keys rule out most of the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators.alerts import KEY_PREFIX, lookup_alerts
from ledgerlake.sources.stores import ALERT_COLUMNS

LEADING = 2  # characters of an id that name its folder
OTHERS = "others"  # the folder of ids that begin with something else than hexadecimal digits
SCHEMA = ", ".join(f"{name} {'timestamp' if name == 'expires_at' else 'string'}" for name in ALERT_COLUMNS) + ", leading string"


def write_alert_table(alerts: DataFrame, path: str) -> None:
    """Write the alerts as a new table under ``path``, one or more sorted files for each beginning of an id."""
    own = F.substring("alert_key", len(KEY_PREFIX) + 1, LEADING)
    leading = F.when(F.col("alert_key").startswith(KEY_PREFIX) & own.rlike(rf"^[0-9a-f]{{{LEADING}}}\z"), own).otherwise(OTHERS)
    (
        alerts.select(*ALERT_COLUMNS, leading.alias("leading"))
        .repartitionByRange("leading", "alert_key")
        .sortWithinPartitions("leading", "alert_key")
        .write.partitionBy("leading")
        .option("parquet.bloom.filter.enabled#alert_key", "true")
        .parquet(path)
    )


def find_alerts(spark: SparkSession, path: str, prefix: str) -> DataFrame:
    """The alerts in the table under ``path`` whose key starts with ``prefix``, compared exactly."""
    own = prefix.removeprefix(KEY_PREFIX)[:LEADING] if prefix.startswith(KEY_PREFIX) else ""
    here = F.col("leading").startswith(own) | (F.col("leading") == OTHERS)
    return lookup_alerts(spark.read.schema(SCHEMA).parquet(path).filter(here), prefix).select(*ALERT_COLUMNS)


def find_alert(spark: SparkSession, path: str, key: str) -> DataFrame:
    """The alert with this very key, if there is one."""
    return find_alerts(spark, path, key).filter(F.col("alert_key") == key)
