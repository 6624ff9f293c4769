"""Batch jobs over documents, the landing listing and the order change topic.

Every function takes ``(spark, base_dir)`` and reads its tables from ``base_dir``.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.operators import changes, documents, landing
from orderflow.sources.documents import read_customer_documents, read_order_documents, write_documents
from orderflow.sources.tables import read_table
from orderflow.session import checkpoint_root, scratch_path

# Moment at which orders_as_of reconstructs the orders: 2026-06-01 00:00:00 UTC.
ORDERS_AS_OF = datetime(2026, 6, 1, tzinfo=timezone.utc)


def _ms(moment: datetime) -> int:
    return int(moment.timestamp() * 1000)


# Documents.
def split_names(spark: SparkSession, base_dir: str) -> DataFrame:
    return documents.split_names(read_table(spark, base_dir, "signups"))


def split_addresses(spark: SparkSession, base_dir: str) -> DataFrame:
    return documents.split_addresses(read_table(spark, base_dir, "signups"))


def pack_baskets(spark: SparkSession, base_dir: str) -> DataFrame:
    return documents.pack_baskets(read_table(spark, base_dir, "cart_picks"))


def produce_customer_documents(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write customer documents as JSON Lines and return them as read back."""
    out_dir = out_dir or scratch_path(spark, "customer-documents")
    docs = documents.customer_documents(read_table(spark, base_dir, "signups"))
    write_documents(docs, out_dir)
    return read_customer_documents(spark, out_dir)


def produce_order_documents(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write order documents as JSON Lines and return them as read back."""
    out_dir = out_dir or scratch_path(spark, "order-documents")
    docs = documents.order_documents(documents.pack_baskets(read_table(spark, base_dir, "cart_picks")))
    write_documents(docs, out_dir)
    return read_order_documents(spark, out_dir)


# Change feed.
def read_change_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    return changes.read_change_feed(read_table(spark, base_dir, "order_changes"))


def capture_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    return changes.capture_changes(read_table(spark, base_dir, "orders_snapshot"), read_table(spark, base_dir, "raw_orders"))


def apply_order_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    return changes.apply_order_changes(read_table(spark, base_dir, "raw_orders"), read_change_feed(spark, base_dir))


def orders_as_of(spark: SparkSession, base_dir: str) -> DataFrame:
    return changes.orders_as_of(read_change_feed(spark, base_dir), _ms(ORDERS_AS_OF))


def changes_per_order(spark: SparkSession, base_dir: str) -> DataFrame:
    return changes.changes_per_order(read_change_feed(spark, base_dir))


def change_feed_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    return changes.change_feed_lag(read_table(spark, base_dir, "order_changes"))


def change_feed_offset_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    return changes.change_feed_offset_gaps(read_table(spark, base_dir, "order_changes"))


def order_customer_reassignments(spark: SparkSession, base_dir: str) -> DataFrame:
    return changes.order_customer_reassignments(
        read_table(spark, base_dir, "orders_snapshot"),
        read_table(spark, base_dir, "raw_orders"),
        read_table(spark, base_dir, "raw_customer"),
    )


# Landing listing.
def _outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    classified = landing.classify(read_table(spark, base_dir, "landing_files"))
    return landing.landing_outcomes(
        classified, read_table(spark, base_dir, "raw_orders"), read_table(spark, base_dir, "raw_customer")
    )


def scan_landing_files(spark: SparkSession, base_dir: str) -> DataFrame:
    return landing.scan_landing_files(read_table(spark, base_dir, "landing_files"))


def reject_malformed_files(spark: SparkSession, base_dir: str) -> DataFrame:
    return landing.reject_malformed_files(landing.classify(read_table(spark, base_dir, "landing_files")))


def landing_file_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each landing file's outcome, without loading anything."""
    return landing.outcome_report(_outcomes(spark, base_dir))


def parse_order_files(spark: SparkSession, base_dir: str) -> DataFrame:
    return landing.parse_order_files(_outcomes(spark, base_dir))


def parse_customer_files(spark: SparkSession, base_dir: str) -> DataFrame:
    return landing.parse_customer_files(_outcomes(spark, base_dir))


def landing_schema_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """New, missing, renamed or retyped fields of the landing documents."""
    return landing.landing_schema_drift(landing.classify(read_table(spark, base_dir, "landing_files")))


def late_arriving_files(spark: SparkSession, base_dir: str) -> DataFrame:
    return landing.late_arriving_files(_outcomes(spark, base_dir))


def order_change_feed(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """Publish snapshot-diff order changes to the orders topic and deliver them to the live table.

    The topic, the live table and the stream checkpoint live under ``work_dir``
    (default: a folder under the checkpoint root). Runs add to them; the rows returned
    are the changes between the tables in ``base_dir``.
    """
    from orderflow.streaming.changes import publish_and_deliver

    return publish_and_deliver(
        read_table(spark, base_dir, "orders_snapshot"), read_table(spark, base_dir, "raw_orders"),
        work_dir or f"{checkpoint_root(spark)}/order-change-feed", _ms(datetime.now(timezone.utc)))


def landing_outcomes_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Files, bytes and outcomes per landing day (UTC) and entity, without loading anything."""
    return landing.landing_outcomes_daily(_outcomes(spark, base_dir))
