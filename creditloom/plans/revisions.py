"""Upsert revisions into the stored loan book and refresh the derived segment risk table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit, struct, when

from creditloom.errors import InputError
from creditloom.functions.numbers import zero_if_null
from creditloom.operators.ranking import deduplicate_by_key, first_per_key
from creditloom.portfolio import Portfolio
from creditloom.risk.scorecard import RISK_GROUP, SEGMENT_RISK_SCHEMA
from creditloom.session import run_concurrently
from creditloom.sources.files import join_path
from creditloom.sources.schemas import SOURCE_SCHEMAS
from creditloom.sources.scratch import materialize
from creditloom.sources.versioned import VersionedTable

STORED_BOOK_SCHEMA = {
    **SOURCE_SCHEMAS["loan_book"],
    "revision_id": "bigint",
    "revised_at": "timestamp_ntz",
    "change_type": "string",
}

# Segment risk metrics compared between versions, keyed by output column prefix.
_TRACKED_METRICS = {
    "loans": "total_loans",
    "defaults": "actual_defaults",
    "exposure": "total_exposure",
    "par_value": "par_value",
}


class LoanBookStore:
    """Versioned store for the raw loan book, holding the latest revision of each loan."""

    def __init__(self, spark: SparkSession, store_dir: str):
        self.table = VersionedTable(
            spark, join_path(store_dir, "loan_book"), STORED_BOOK_SCHEMA, ["loan_id"]
        )

    def start(self, loan_book: DataFrame) -> None:
        """Overwrite the store with a deduplicated loan book export."""
        loans = deduplicate_by_key(loan_book, "loan_id").withColumn(
            "change_type", lit("kept")
        )
        null_revision_cols = dict.fromkeys(("revision_id", "revised_at"), lit(None))
        self.table.replace(loans.withColumns(null_revision_cols))

    def merge(self, revisions: DataFrame) -> None:
        """Upsert revisions by ``loan_id``.

        A revision only replaces an older one, so batches can be replayed or arrive out of order.
        """
        if not self.table.version():
            raise InputError(
                f"no loan book is stored in {self.table.path}; store an export first"
            )
        latest = materialize(_get_latest_revisions(revisions))
        sequence_key = struct("revised_at", "revision_id")
        existing = self.table.lookup(latest.select("loan_id")).select(
            "loan_id",
            sequence_key.alias("stored_age"),
            col("change_type").alias("stored_type"),
        )
        in_initial_load = col("stored_type").isin("kept", "updated")
        self.table.write(
            latest.join(existing, "loan_id", "left")
            .filter(
                col("stored_age.revised_at").isNull()
                | (sequence_key > col("stored_age"))
            )
            .withColumn(
                "change_type", when(in_initial_load, "updated").otherwise("inserted")
            )
        )

    def read(self) -> DataFrame:
        return self.table.read()


def apply_revisions(loan_book: DataFrame, revisions: DataFrame) -> DataFrame:
    """Return the loan book with all revisions merged, without writing to a store."""
    versions = loan_book.unionByName(revisions, allowMissingColumns=True)
    return _get_latest_revisions(versions).select(*loan_book.columns)


def _get_latest_revisions(versions: DataFrame) -> DataFrame:
    return first_per_key(
        versions, ["loan_id"], [desc("revised_at"), desc("revision_id")]
    )


def segment_risk_table(spark: SparkSession, store_dir: str) -> VersionedTable:
    return VersionedTable(
        spark, join_path(store_dir, "segment_risk"), SEGMENT_RISK_SCHEMA
    )


def refresh_segment_risk(
    spark: SparkSession, data_dir: str, store_dir: str
) -> DataFrame:
    """Run the nightly job: merge revisions, rebuild the view and return a before/after comparison.

    The first run also writes the unrevised loan book and its view. Every share in the view depends
    on the whole book, so each run is a full refresh whose new version omits groups left empty.
    """
    portfolio = Portfolio(spark, data_dir)
    book_store = LoanBookStore(spark, store_dir)
    risk_table = segment_risk_table(spark, store_dir)

    def initialize_view() -> None:
        if not risk_table.version():
            risk_table.replace(portfolio.segment_risk(portfolio.table("loan_book")))

    def merge_and_build_view() -> DataFrame:
        if not book_store.table.version():
            book_store.start(portfolio.table("loan_book"))
        book_store.merge(portfolio.table("loan_revisions"))
        return portfolio.segment_risk(book_store.read())

    _, revised_view = run_concurrently(spark, initialize_view, merge_and_build_view)
    previous_view = risk_table.read()
    risk_table.replace(revised_view)
    return compare_segment_risk(previous_view, risk_table.read())


def compare_segment_risk(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare two versions of the segment risk view. Tracked metrics are 0 for a missing group."""
    joined_df = before.alias("before").join(
        after.alias("after"), list(RISK_GROUP), "full"
    )
    return joined_df.select(
        *RISK_GROUP,
        *(
            zero_if_null(f"{version}.{column}").alias(f"{name}_{version}")
            for name, column in _TRACKED_METRICS.items()
            for version in ("before", "after")
        ),
        "after.par_concentration_pct",
        "after.concentration_flag",
        "after.segment_risk_label",
    )
