import gzip
from decimal import Decimal
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import col, raise_error

from creditloom.errors import CreditloomError, InputError
from creditloom.plans.intake import ingest_csv
from creditloom.sources import versioned
from creditloom.sources.outputs import OutputDataset
from creditloom.sources.schemas import (
    LEDGER_FILE_SCHEMA,
    LOAN_FILE_SCHEMA,
    create_literal_df,
)
from creditloom.sources.scratch import get_checkpoint_dir
from creditloom.sources.versioned import VersionedTable
from tests.builders import collect_by_key
from tests.compare import assert_same_rows, get_query_plan

KEY_VALUE_SCHEMA = {"key": "int", "part": "string", "value": "int"}


def test_ingests_ledger_csv_with_malformed_records(spark, tmp_path):
    # Both the valid and the malformed lines are synthetic test data.
    lines = [
        ",".join(LEDGER_FILE_SCHEMA),
        "1,1,PAYMENT,10.005,C1,20,10,M1,0",
        "1,1,PAYMENT,10.005,C1,20,10,M1,0",
        "1,2,PAYMENT ,?,C1,,10,,0",
        '2,1,"","1,250.00",C1,20,10,"a,b",0',
        "3,1,PAYMENT,10,C1,20,10,M1,0,resent",
        "4,1,PAYMENT,10,C1,20,10,M1,0,",
        "5,1,PAYMENT,10,C1,20,10,M1,0,,x",
        "6,1,PAYMENT,10,C1",
        "7,?,PAYMENT,10,C1,20,10,M1,0",
        "",
    ]
    (tmp_path / "ledger.csv").write_text("\n".join(lines))
    for _ in range(2):
        ingested_df = ingest_csv(
            spark, "ledger", str(tmp_path / "ledger.csv"), str(tmp_path / "out")
        )
    assert_same_rows(
        ingested_df.select("txn_id", "transaction_type", "amount"),
        [(1, "PAYMENT", Decimal("10.01")), (1, "PAYMENT ", None), (2, None, None)],
    )


def test_ingests_gzipped_loan_csv_with_malformed_records(spark, tmp_path):
    # Both the valid and the malformed lines are synthetic test data.
    terms = "5000, 36 months,9.5%,160,A,A1,50000,Default,{dti},Jan-2015,CA"
    note = '"' + 'ø, ""quoted"" \\' * 3000 + '"'
    lines = [
        ",".join(LOAN_FILE_SCHEMA),
        f"1,{terms.format(dti=3)},700,704,5,0,10%,100,9,car,{note}",
        f"2,{terms.format(dti='NaN')}",
        f"2,{terms.format(dti=4)}",
        f"3,{terms.format(dti=3)},700,704,5,0,10%,100,9,car,unquoted, note",
        "End of export: 4 records",
    ]
    (tmp_path / "loans.csv.gz").write_bytes(gzip.compress("\n".join(lines).encode()))
    ingested_df = ingest_csv(
        spark, "loans", str(tmp_path / "loans.csv.gz"), str(tmp_path / "out")
    )
    assert_same_rows(
        ingested_df.select("loan_id", "term", "dti", "total_acc"),
        [
            (1, " 36 months", 3.0, 9),
            (2, " 36 months", None, None),
            (2, " 36 months", 4.0, None),
        ],
    )


def test_reading_partially_written_output_raises(spark, tmp_path):
    output = OutputDataset("result", {"id": "bigint"}, "csv")
    output.write(spark.range(3), str(tmp_path))
    assert output.read(spark, str(tmp_path)).count() == 3
    with pytest.raises(Exception, match="stopped"):
        output.write(
            spark.range(3).select(raise_error("stopped").alias("id")), str(tmp_path)
        )
    with pytest.raises(InputError, match="absent or unfinished"):
        output.read(spark, str(tmp_path))


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_explicit_checkpoint_dir(master):
    session = Mock(**{"sparkContext.master": master, "conf.get.return_value": None})
    session.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(CreditloomError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(session)
    session.conf.get.return_value = "hdfs:///shared"
    get_checkpoint_dir(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_keyed_table_upserts_deletes_and_compacts(spark, tmp_path):
    table = VersionedTable(
        spark, str(tmp_path), KEY_VALUE_SCHEMA, key=["key"], max_changes=3
    )
    assert table.read().count() == 0
    batches = [
        [(1, "a", 1), (2, "a", 2), (9, "a", None)],
        [(2, "b", 20), (3, "b", 3)],
        [(1, "a", None)],
        [],
        [(1, "c", 100), (3, "b", None)],
    ]
    expected = {}
    for version, batch in enumerate(batches, 1):
        table.write(
            create_literal_df(spark, batch, KEY_VALUE_SCHEMA),
            removed=col("value").isNull(),
        )
        expected |= {row[0]: row for row in batch}
        assert table.version() == version
        assert_same_rows(
            table.read(), [row for row in expected.values() if row[2] is not None]
        )
    superseded = table.superseded_paths()
    assert len(superseded) == 4 and all(Path(path).exists() for path in superseded)
    assert not [
        path
        for path in superseded
        for file in table.read().inputFiles()
        if path in file
    ]


def test_upserted_bucketed_table_is_read_without_join_or_window(spark, tmp_path):
    def open_table():
        return VersionedTable(
            spark, str(tmp_path), KEY_VALUE_SCHEMA, key=["key"], bucket_by="key"
        )

    first_batch = [(key, "a", key) for key in range(20)]
    for batch in (first_batch, [(0, "b", 100), (1, "a", None)], [], [(2, "a", None)]):
        open_table().write(
            create_literal_df(spark, batch, KEY_VALUE_SCHEMA),
            removed=col("value").isNull(),
        )
    snapshot_df = open_table().read()
    assert_same_rows(snapshot_df, [(0, "b", 100), *first_batch[3:]])
    assert "Join" not in get_query_plan(snapshot_df) and "Window" not in get_query_plan(
        snapshot_df
    )
    assert_same_rows(open_table().changes(after=1), [(0, "b", 100)])


def test_reading_changes_requires_only_latest_manifest(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, max_changes=2)
    for version in range(1, 5):
        table.write(create_literal_df(spark, [(version, "a", 0)], KEY_VALUE_SCHEMA))
    for manifest in sorted(tmp_path.glob("_manifests/*.json"))[:-1]:
        # Simulate a corrupted manifest.
        manifest.write_text("unreadable")
    reopened = VersionedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    assert sorted(collect_by_key(reopened.changes(after=1), "key")) == [2, 3, 4]


def test_compacting_appended_batches_preserves_change_history(spark, tmp_path):
    table = VersionedTable(
        spark, str(tmp_path), KEY_VALUE_SCHEMA, partition_by="part", max_changes=2
    )
    for version in range(1, 6):
        table.write(create_literal_df(spark, [(version, "a", 0)], KEY_VALUE_SCHEMA))
    assert len(table.read().inputFiles()) == 2
    for after_version in range(6):
        assert sorted(collect_by_key(table.changes(after_version), "key")) == list(
            range(after_version + 1, 6)
        )


def test_metadata_reads_per_write_stay_constant(spark, tmp_path, monkeypatch):
    calls = []
    for name in ("exists", "list_names", "read_text"):
        original = getattr(versioned, name)
        monkeypatch.setattr(
            versioned,
            name,
            lambda *args, read=original: calls.append(args) or read(*args),
        )
    table = VersionedTable(spark, str(tmp_path), {"id": "bigint"})
    call_counts = []
    for _ in range(12):
        calls.clear()
        table.write(spark.range(0, 1, 1, 1))
        call_counts.append(len(calls))
    assert len(set(call_counts)) == 1 and all(
        path.endswith(".json") for _, path in calls
    )
    assert VersionedTable(spark, str(tmp_path), {"id": "bigint"}).version() == 12


def test_lookup_prunes_partitions(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, partition_by="part")
    for batch in ([(1, "a", 1), (2, "b", 2)], [], [(3, "a", 3), (4, "a", 4)]):
        table.write(create_literal_df(spark, batch, KEY_VALUE_SCHEMA))
    lookup_keys_df = create_literal_df(
        spark, [(1, "a"), (4, "a"), (5, "a")], KEY_VALUE_SCHEMA
    ).drop("value")
    matched_df = table.lookup(lookup_keys_df)
    assert sorted(collect_by_key(matched_df, "key")) == [1, 4]
    assert "PartitionFilters" in get_query_plan(matched_df)
    assert sorted(collect_by_key(table.changes(after=1), "key")) == [3, 4]


def test_snapshot_reads_are_isolated_from_failed_and_later_writes(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), {"id": "bigint"})
    table.replace(spark.range(3))
    snapshot_df = table.read()
    with pytest.raises(Exception, match="stopped"):
        table.replace(spark.range(5).select(raise_error("stopped").alias("id")))
    assert (table.version(), table.read().count()) == (1, 3)
    table.replace(spark.range(5))
    assert (snapshot_df.count(), table.read().count()) == (3, 5)
