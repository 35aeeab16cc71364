"""Incremental stores for the cleaned ledger and its derived monthly summaries, features and alerts.

Each derived table uses the version number of the ledger it reflects. A failure between two writes
leaves it lagging until the next batch catches it up from the ledger's changes, so no transaction
is lost or double-counted.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from creditloom.features.behavior import MONTHLY_FEATURES_SCHEMA
from creditloom.features.ledger import (
    CLEAN_LEDGER_SCHEMA,
    CUSTOMER_MONTH_KEYS,
    MONTHLY_TOTALS_SCHEMA,
    clean_ledger,
    merge_totals,
    aggregate_monthly_totals,
    summarise_totals,
)
from creditloom.features.trends import with_trends
from creditloom.risk.anomalies import balance_deteriorates
from creditloom.sources.files import join_path
from creditloom.sources.schemas import Schema
from creditloom.sources.scratch import materialize
from creditloom.sources.versioned import VersionedTable

ALERT_COLUMNS = (
    *CUSTOMER_MONTH_KEYS,
    "closing_balance",
    "mean_balance",
    "balance_slope_3m",
    "distress_duration_6m",
)

# Ledger versions in which a customer-month was created and last updated.
_LINEAGE_SCHEMA = {"opened_in": "int", "amended_in": "int"}


class LedgerStore:
    """Stores the cleaned, deduplicated ledger."""

    source = "ledger_entries"

    def __init__(self, spark: SparkSession, store_dir: str):
        self.spark, self.store_dir = spark, store_dir
        self.ledger = VersionedTable(
            spark,
            join_path(store_dir, "ledger_clean"),
            CLEAN_LEDGER_SCHEMA,
            partition_by="month_key",
        )

    def add(self, batch: DataFrame) -> None:
        """Append new transactions. Duplicates share a month, so only the batch's months are scanned."""
        incoming_df = clean_ledger(batch)
        if self.ledger.version():
            incoming_df = materialize(incoming_df)
            existing_df = self.ledger.lookup(incoming_df.select("txn_id", "month_key"))
            incoming_df = incoming_df.join(existing_df, "txn_id", "left_anti")
        self.ledger.write(incoming_df)

    def read(self) -> DataFrame:
        return self.ledger.read()


class MonthStore(LedgerStore):
    """Maintains the latest aggregates for each customer-month."""

    def __init__(self, spark: SparkSession, store_dir: str):
        super().__init__(spark, store_dir)
        self.totals = self._monthly_table(
            "month_totals", {**MONTHLY_TOTALS_SCHEMA, **_LINEAGE_SCHEMA}
        )

    def add(self, batch: DataFrame) -> None:
        """Merge new transactions into the stored totals without reprocessing earlier ones."""
        super().add(batch)
        version = self.ledger.version()
        new_totals = materialize(
            aggregate_monthly_totals(self.ledger.changes(after=self.totals.version()))
        )
        merged_totals = merge_totals(
            new_totals,
            self.totals.lookup(new_totals.select(*CUSTOMER_MONTH_KEYS)),
            coalesce("opened_in", lit(version)).alias("opened_in"),
            lit(version).alias("amended_in"),
        )
        self.totals.write(merged_totals, version=version)

    def read(self) -> DataFrame:
        return summarise_totals(self.totals.read())

    def _monthly_table(self, name: str, schema: Schema) -> VersionedTable:
        """Return a table bucketed by customer, so a batch reads only its customers' buckets."""
        path = join_path(self.store_dir, name)
        return VersionedTable(
            self.spark, path, schema, CUSTOMER_MONTH_KEYS, bucket_by="customer_id"
        )

    def _customers_since(self, version: int) -> DataFrame:
        return materialize(
            self.ledger.changes(after=version).select("customer_id").distinct()
        )

    def _features_of(self, customers: DataFrame) -> DataFrame:
        """Compute these customers' features for all months, since late rows affect later trends."""
        return with_trends(
            summarise_totals(self.totals.lookup(customers), *_LINEAGE_SCHEMA)
        )


class FeatureStore(MonthStore):
    """Maintains monthly and trend features, recomputed only for customers with new transactions."""

    def __init__(self, spark: SparkSession, store_dir: str):
        super().__init__(spark, store_dir)
        self.features = self._monthly_table(
            "features", {**MONTHLY_FEATURES_SCHEMA, **_LINEAGE_SCHEMA}
        )

    def add(self, batch: DataFrame) -> None:
        super().add(batch)
        customers = self._customers_since(self.features.version())
        self.features.write(self._features_of(customers), version=self.ledger.version())

    def read(self, since: int = 0) -> DataFrame:
        """Return the features with a ``row_state`` change status relative to version ``since``."""
        row_state = (
            when(col("opened_in") > since, "new")
            .when(col("amended_in") > since, "amended")
            .otherwise("carried")
        )
        return self.features.read().select(
            *MONTHLY_FEATURES_SCHEMA, row_state.alias("row_state")
        )


class AlertStore(MonthStore):
    """Maintains active alerts for customer-months with a sharp balance drop and a downward trend."""

    def __init__(self, spark: SparkSession, store_dir: str):
        super().__init__(spark, store_dir)
        schema = {name: MONTHLY_FEATURES_SCHEMA[name] for name in ALERT_COLUMNS}
        self.alerts = self._monthly_table("alerts", schema)

    def add(self, batch: DataFrame) -> None:
        """Insert, update and delete alerts for the customers in the batch."""
        super().add(batch)
        customers = self._customers_since(self.alerts.version())
        existing_alerts = self.alerts.lookup(customers).select(
            *CUSTOMER_MONTH_KEYS, lit(True).alias("stood")
        )
        alert_changes = (
            self._features_of(customers)
            .join(existing_alerts, list(CUSTOMER_MONTH_KEYS), "left")
            .filter(balance_deteriorates() | col("stood"))
        )
        self.alerts.write(
            alert_changes,
            removed=~balance_deteriorates(),
            version=self.ledger.version(),
        )

    def read(self) -> DataFrame:
        return self.alerts.read()
