"""The lender's source tables in one folder, and the datasets that many jobs derive from them."""

import threading
from collections.abc import Callable
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_list, explode_outer

from creditloom.features.behavior import (
    PROFILE_INPUTS,
    behavior_fact,
    build_behavior_profiles,
    build_monthly_features,
    compute_signal_ranges,
    with_risk_score,
)
from creditloom.features.ledger import clean_ledger, build_monthly_summary
from creditloom.features.loans import (
    clean_loans,
    loan_features,
    loan_ratios,
    with_region,
)
from creditloom.features.master import (
    build_latest_master_rows,
    latest_months,
    build_master_table,
    model_matrix,
    build_recent_master_rows,
)
from creditloom.features.trends import with_trends
from creditloom.forecasting.reports import forecast_fact, deduplicate_forecasts
from creditloom.models.explain import with_contributions
from creditloom.models.scoring import read_trees
from creditloom.models.trees import Forest, load_forest
from creditloom.risk.scorecard import assess_loan_risk, segment_risk
from creditloom.risk.scores import (
    PREDICTION_FACT_SCHEMA,
    predicted_loans,
    scored_outcomes,
)
from creditloom.session import run_concurrently
from creditloom.sources.scratch import materialize
from creditloom.sources.tables import read_table, table_path


def _dataset(build: Callable[["Portfolio"], Any]) -> property:
    def get(portfolio: "Portfolio") -> Any:
        return portfolio._once(build.__name__, partial(build, portfolio))

    return property(get, doc=build.__doc__)


class Portfolio:
    """Builds each shared dataset once, on first use, even if several threads ask for it.

    Most datasets are plain plans that Spark prunes to what a job needs. Those that every user
    reads more than once are materialized.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._built: dict[str, Any] = {}
        self._locks: dict[str, threading.Lock] = {}

    def _once(self, name: str, build: Callable[[], Any]) -> Any:
        with self._locks.setdefault(name, threading.Lock()):
            if name not in self._built:
                self._built[name] = build()
            return self._built[name]

    def table(self, name: str) -> DataFrame:
        return self._once(name, partial(read_table, self.spark, self.data_dir, name))

    def with_book(self, book: DataFrame) -> "Portfolio":
        """The same tables with another raw loan book. Work that needs no loans is kept."""
        other = Portfolio(self.spark, self.data_dir)
        shared = (
            "monthly_features",
            "latest_months",
            "behavior_fact",
            "profiles",
            "forest",
            "forecast_fact",
        )
        other._built = {
            name: self._built[name] for name in shared if name in self._built
        }
        other._built["loan_book"] = book
        return other

    def prepare(self, *datasets: str) -> "Portfolio":
        """Build independent datasets side by side, ahead of their use."""
        run_concurrently(
            self.spark, *(partial(getattr, self, name) for name in datasets)
        )
        return self

    @_dataset
    def links(self) -> DataFrame:
        return self.table("account_links")

    @_dataset
    def ledger(self) -> DataFrame:
        return clean_ledger(self.table("ledger_entries"))

    @_dataset
    def months(self) -> DataFrame:
        return build_monthly_summary(self.ledger)

    @_dataset
    def monthly_features(self) -> DataFrame:
        return materialize(build_monthly_features(self.table("ledger_entries")))

    @_dataset
    def latest_months(self) -> DataFrame:
        return materialize(latest_months(self.monthly_features))

    @_dataset
    def behavior_fact(self) -> DataFrame:
        return behavior_fact(self.monthly_features)

    @_dataset
    def profiles(self) -> DataFrame:
        months = materialize(with_trends(self.months).select(*PROFILE_INPUTS))
        return build_behavior_profiles(
            with_risk_score(months, compute_signal_ranges(months))
        )

    @_dataset
    def loans(self) -> DataFrame:
        return clean_loans(self.table("loan_book"))

    @_dataset
    def loan_ratios(self) -> DataFrame:
        """Loan features for jobs that do not use utilisation, and so need not wait for a median."""
        return loan_ratios(self.loans)

    @_dataset
    def loan_features(self) -> DataFrame:
        return loan_features(materialize(self.loans))

    @_dataset
    def loans_with_accounts(self) -> DataFrame:
        """Loan features with the linked ``accounts``, joined in the shuffle that drops copies."""
        by_loan = self.links.repartition("loan_id").groupBy("loan_id")
        accounts = by_loan.agg(collect_list("customer_id").alias("accounts"))
        return loan_features(
            materialize(self.loans.join(accounts, "loan_id", "left")), "accounts"
        )

    @_dataset
    def linked_loans(self) -> DataFrame:
        """The loan features with the ``customer_id`` of the loan's link, if it has one."""
        linked = self.loans_with_accounts.withColumn(
            "customer_id", explode_outer("accounts")
        )
        return linked.drop("accounts")

    @_dataset
    def master(self) -> DataFrame:
        self.prepare("monthly_features", "loan_features", "links")
        return build_master_table(self.loan_features, self.links, self.monthly_features)

    @_dataset
    def latest_master(self) -> DataFrame:
        self.prepare("monthly_features", "loan_features", "links")
        return build_latest_master_rows(
            self.loan_features, self.links, self.monthly_features
        )

    @_dataset
    def matrix(self) -> DataFrame:
        return model_matrix(self.latest_master)

    @_dataset
    def scored_outcomes(self) -> DataFrame:
        return scored_outcomes(self.loans, self.table("loan_scores"))

    @_dataset
    def forecasts(self) -> DataFrame:
        return deduplicate_forecasts(self.table("affiliate_forecasts"))

    @_dataset
    def forecast_fact(self) -> DataFrame:
        return materialize(forecast_fact(self.forecasts))

    @_dataset
    def trees(self) -> DataFrame:
        return read_trees(self.spark, table_path(self.data_dir, "serving_trees"))

    @_dataset
    def forest(self) -> Forest:
        return load_forest(self.trees)

    @_dataset
    def explained(self) -> DataFrame:
        """The test loans with their features' contributions under the model in service."""
        self.prepare("forest", "linked_loans", "latest_months")
        recent = build_recent_master_rows(self.linked_loans, self.latest_months)
        return with_contributions(model_matrix(recent), self.forest)

    @_dataset
    def predictions(self) -> DataFrame:
        return materialize(
            self.predicted(self.loans_with_accounts).select(*PREDICTION_FACT_SCHEMA)
        )

    def predicted(self, loans: DataFrame) -> DataFrame:
        """Those of the loans that are recent and have a champion score, with that score."""
        return predicted_loans(loans, self.table("loan_scores"))

    def assessed(self, loans: DataFrame) -> DataFrame:
        """The predicted loans with their borrowers' behaviour and composite risk."""
        return assess_loan_risk(self.predicted(loans), self.links, self.profiles)

    def with_region(self, loans: DataFrame) -> DataFrame:
        return with_region(loans, self.table("state_regions"))

    def segment_risk(self, book: DataFrame) -> DataFrame:
        """The segment risk view of a raw loan book, under this ledger, its links and scores."""
        return segment_risk(
            self.assessed(self.with_region(loan_ratios(clean_loans(book))))
        )
