from sluiceway.llm.__main__ import main


def test_job_writes_parquet_output(spark, corpus_dir, sample_texts, tmp_path):
    main(["personal_data", "--data", corpus_dir, "--output", f"{tmp_path}/spans"])
    assert spark.read.parquet(f"{tmp_path}/spans").count() == len(sample_texts)
