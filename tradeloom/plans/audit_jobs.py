"""The consumer's audit of the message log: decode with a JSON fallback,
check envelopes and trades, split valid trades from rejects, and count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradeloom.operators import payloads, quality
from tradeloom.plans.log_jobs import trade_records
from tradeloom.session import allow_duplicate_json_keys


def analyzed_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    allow_duplicate_json_keys(spark)
    decoded = payloads.decode_with_fallback(trade_records(spark, tables_dir))
    return quality.analyze_messages(decoded)


def checked_elements(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.message_elements(analyzed_messages(spark, tables_dir))


def message_outcome(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcome class and valid / invalid counts of every trade-topic message."""
    return quality.message_outcome(analyzed_messages(spark, tables_dir))


def validate_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every element of every message whose data is an array, checked."""
    return quality.validate_trades(checked_elements(spark, tables_dir))


def audit_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid trades as the consumer types them."""
    return quality.valid_trades(checked_elements(spark, tables_dir))


def trade_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invalid trades of handled messages, with their JSON text and reason."""
    return quality.trade_rejects(checked_elements(spark, tables_dir))


def consumer_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The consumer's counters over the whole log."""
    return quality.consumer_metrics(message_outcome(spark, tables_dir))


def trade_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One readable line per valid trade."""
    return quality.trade_lines(audit_trades(spark, tables_dir))

