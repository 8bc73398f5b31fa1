"""File streams over tables in each of their stored forms."""

from veilkit.streaming.jobs import run_available, stream_of


def test_a_folder_named_like_a_file_is_read_whole(spark, tmp_path):
    path, found = f"{tmp_path}/tickets.parquet", []
    spark.range(6).repartition(3).write.parquet(path)
    run_available(stream_of(spark, path, spark.read.parquet(path).schema), lambda batch, _: found.extend(r.id for r in batch.collect()),
                  f"{tmp_path}/checkpoint")
    assert sorted(found) == list(range(6))
