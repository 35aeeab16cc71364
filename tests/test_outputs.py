"""Tests for writing partitioned output datasets."""

from creditloom.sources.outputs import OutputDataset
from tests.compare import assert_same_rows
from tests.job_costs import collect_job_metrics


def test_partitioned_write_does_not_buffer_rows(spark, tmp_path):
    output = OutputDataset(
        "numbers", {"id": "bigint", "parity": "string"}, partition_by="parity"
    )
    input_df = spark.range(2000).selectExpr(
        "id", "if(id % 2 = 0, 'even', 'odd') as parity"
    )
    original_conf = spark.conf.getAll
    assert (
        collect_job_metrics(
            spark, lambda: output.write(input_df, str(tmp_path))
        ).working_bytes
        == 0
    )
    assert spark.conf.getAll == original_conf
    assert (tmp_path / "numbers" / "parity=odd").is_dir()
    assert_same_rows(output.read(spark, str(tmp_path)), input_df)
