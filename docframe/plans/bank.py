"""Bank jobs: approval outcomes, validation, batch settlement, ledger legs and
the settled accounts collection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docframe.operators import ledger
from docframe.operators.ranking import global_positions
from docframe.sources.tables import read_collection, write_version


def _approvals(spark: SparkSession, root: str) -> DataFrame:
    return read_collection(spark, root, "transfer_approvals")


def _accounts(spark: SparkSession, root: str) -> DataFrame:
    return read_collection(spark, root, "accounts")


def approval_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Approved, denied or timed out, per transfer request."""
    return ledger.approval_outcomes(_approvals(spark, root))


def validate_transfers(spark: SparkSession, root: str) -> DataFrame:
    """Amount and account checks of each request against the accounts snapshot."""
    checked = ledger.validate(ledger.requests(_approvals(spark, root)), _accounts(spark, root))
    return checked.select(F.col("_id").alias("request_id"), "from_id", "to_id",
                          F.col("amount").cast(ledger.MONEY).alias("amount"), "status")


def settle_transfers(spark: SparkSession, root: str) -> DataFrame:
    """Settle the batch: write the per-request outcomes and the settled
    accounts as one new version; returns the stored outcomes."""
    outcomes = write_version(ledger.settle(_approvals(spark, root), _accounts(spark, root)),
                             "transfer_outcomes")
    settled = ledger.apply_legs(_accounts(spark, root), ledger.legs(outcomes))
    write_version(settled, "accounts")
    return outcomes


def settled_balances(spark: SparkSession, root: str) -> DataFrame:
    """The accounts collection after the batch settlement."""
    outcomes = ledger.settle(_approvals(spark, root), _accounts(spark, root))
    return ledger.apply_legs(_accounts(spark, root), ledger.legs(outcomes))


def transfer_legs(spark: SparkSession, root: str) -> DataFrame:
    """Signed debit and credit legs of every committed transfer."""
    return ledger.legs(ledger.settle(_approvals(spark, root), _accounts(spark, root)))


def pending_approvals(spark: SparkSession, root: str) -> DataFrame:
    """Requests without any decision row, newest first, with their position."""
    a = _approvals(spark, root)
    pending = a.groupBy("_id").agg(
        F.count("decision").alias("__decided"),
        F.min("from_id").alias("from_id"), F.min("to_id").alias("to_id"),
        F.min("amount").alias("amount"), F.min("created_at").alias("created_at"),
    ).where(F.col("__decided") == 0)
    ranked = global_positions(pending, [F.col("created_at").desc(), F.col("_id").asc()])
    return ranked.select("position", F.col("_id").alias("request_id"), "from_id", "to_id",
                         F.col("amount").cast(ledger.MONEY).alias("amount"), "created_at")
