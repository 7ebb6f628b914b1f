"""Delivery latency of sensor readings by gateway."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from presstrace.config import DEFAULT_CONFIG, Config
from presstrace.functions.instants import micros_between
from presstrace.operators.quality import get_valid_rows, classify_messages
from presstrace.operators.summaries import exact_quantiles

_LATENCY_QUANTILES = {"median_ms": 0.5, "p90_ms": 0.9, "p99_ms": 0.99, "max_ms": 1.0}


def compute_delivery_latency(
    messages: DataFrame, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Count each gateway's distinct valid ``messages`` and compute exact quantiles of their latency.

    Latency is the time from reading to first receipt. It shows how late readings arrive after a run, and therefore
    how long a load should wait for them.
    """
    latencies = (
        get_valid_rows(classify_messages(messages, config))
        .groupBy("envelope.gateway", "message_id")
        .agg((F.min(micros_between("time", "received_at")) / 1000).alias("delay"))
    )
    # Wrap the gateway in a struct so the key is non-null even for messages without a gateway.
    quantiles = exact_quantiles(
        latencies.withColumn("sender", F.struct("gateway")),
        ["sender"],
        "delay",
        _LATENCY_QUANTILES,
    )
    return quantiles.select(
        "sender.gateway", F.col("count").alias("messages"), *_LATENCY_QUANTILES
    )
