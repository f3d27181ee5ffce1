"""Jobs over order events (``order_log``), provider receipts (``receipt_log``)
and login attempts (``login_log``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventlens.operators import logins as L
from eventlens.operators import orders as O
from eventlens.operators import takeover
from eventlens.sources.tables import load


def _logins(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.login_events(load(spark, data_dir, "login_log"))


def login_fail_pairs(spark: SparkSession, data_dir: str, within="2 seconds") -> DataFrame:
    """Two adjacent failed logins of a user less than ``within`` apart."""
    return L.failure_pairs(_logins(spark, data_dir), within)


def login_fail_pattern(spark: SparkSession, data_dir: str, within="2 seconds") -> DataFrame:
    """The pattern form: a failure strictly followed by a failure within the bound."""
    return L.failure_pattern(_logins(spark, data_dir), within)


def login_fail_bursts(spark: SparkSession, data_dir: str, within="2 seconds", min_count: int = 2) -> DataFrame:
    """Failure periods of ``within`` that gather at least ``min_count`` failures."""
    return L.failure_bursts(_logins(spark, data_dir), within, min_count)


def takeover_review(spark: SparkSession, data_dir: str, wait="1 minute", watch="24 hours") -> DataFrame:
    """Logins that succeed right after a burst of failures, and what the account then did in the shop."""
    behavior = load(spark, data_dir, "user_behavior", ["seq", "user_id", "behavior", "ts"])
    return takeover.takeover_review(load(spark, data_dir, "login_log"), _logins(spark, data_dir), behavior, wait=wait, watch=watch)


def _orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "order_log", ["seq", "order_id", "event_type", "tx_id", "ts"])


def order_timeout_pattern(spark: SparkSession, data_dir: str, within="15 minutes") -> DataFrame:
    """Each create matched with its first later pay, or timed out."""
    return O.timeout_pattern(O.order_events(_orders(spark, data_dir)), within)


def order_deadline(spark: SparkSession, data_dir: str, timeout="15 minutes") -> DataFrame:
    """Verdict per created order at its deadline: paid or timeout."""
    return O.deadline_verdicts(_orders(spark, data_dir), timeout)


def order_pay_status(spark: SparkSession, data_dir: str, timeout="15 minutes") -> DataFrame:
    """Status per order: paid, paid late, timed out or paid without a create."""
    return O.pay_status(_orders(spark, data_dir), timeout)


def _receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.receipts(load(spark, data_dir, "receipt_log"))


def payment_match(spark: SparkSession, data_dir: str, lower="-5 seconds", upper="5 seconds") -> DataFrame:
    """Pays joined to receipts of the same transaction within the band."""
    return O.match_payments(O.pays(_orders(spark, data_dir)), _receipts(spark, data_dir), lower, upper)


def payment_reconcile(spark: SparkSession, data_dir: str, tolerance="5 seconds") -> DataFrame:
    """Matched pairs plus unmatched pays and unmatched receipts."""
    return O.reconcile_payments(O.pays(_orders(spark, data_dir)), _receipts(spark, data_dir), tolerance)


def order_settlement(spark: SparkSession, data_dir: str, timeout="15 minutes", tolerance="5 seconds") -> DataFrame:
    """Order status with whether its payment was confirmed by a receipt."""
    return O.settlement(_orders(spark, data_dir), _receipts(spark, data_dir), timeout, tolerance)
