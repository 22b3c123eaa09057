"""A warehouse built in a session is reused only while its input files stay the same."""

from starmart import jobs


def test_changed_export_changes_the_report(spark, small_dir, tmp_path):
    path = str(tmp_path / "outcome_export.parquet")
    export = spark.read.parquet(f"{small_dir}/outcome_export.parquet")
    export.where("animal_type = 'Dog'").write.parquet(path)
    before = jobs.animals_per_type(spark, str(tmp_path)).collect()
    assert jobs.animals_per_type(spark, str(tmp_path)).collect() == before
    export.where("animal_type = 'Cat'").write.mode("overwrite").parquet(path)
    assert jobs.animals_per_type(spark, str(tmp_path)).collect() != before
