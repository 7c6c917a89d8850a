"""Readiness checks that a delivery has all required files before a warehouse run."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    col,
    concat_ws,
    forall,
    get,
    isnotnull,
    size,
    when,
)

from tillmart.schema import OBJECT_KEYS


def get_first_arrivals(
    upload_log: DataFrame, required: Sequence[str] = OBJECT_KEYS
) -> DataFrame:
    """Return each required file's first arrival time (null if missing) per delivery.

    ``ready`` is true if all required files have arrived. Object keys must match exactly.
    """
    earliest = [
        F.min(when(col("objectkey") == key, col("uploadedat"))) for key in required
    ]
    deliveries = upload_log.groupBy("deliveryno").agg(
        array(*earliest).alias("arrivals")
    )
    return deliveries.withColumn("ready", forall("arrivals", isnotnull))


def check_delivery_readiness(
    upload_log: DataFrame, required: Sequence[str] = OBJECT_KEYS
) -> DataFrame:
    """Return each delivery's count of required files present, missing keys and ready time."""
    missing_keys = [
        when(get("arrivals", i).isNull(), key) for i, key in enumerate(required)
    ]
    return get_first_arrivals(upload_log, required).select(
        "deliveryno",
        size(array_compact("arrivals")).alias("files_present"),
        concat_ws(",", *missing_keys).alias("missing_keys"),
        "ready",
        when(col("ready"), array_max("arrivals")).alias("ready_at"),
    )
