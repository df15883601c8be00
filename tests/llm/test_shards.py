"""Files written by tasks lie where Spark looks for them."""

from signalframe.llm import shards


def test_paths_without_a_scheme_mean_the_same_to_spark_and_the_writer(spark, tmp_path):
    folder = str(tmp_path / "made here")
    whole = shards.shared(spark, folder)
    assert whole.startswith("file:") and shards.shared(spark, whole) == whole

    def write(batches):
        for batch in batches:
            path, file = shards.create(whole, ".bin")
            with file:
                file.write(b"abc")
            yield batch

    spark.range(1).mapInArrow(write, "id bigint").collect()
    found = spark.read.format("binaryFile").load(folder).collect()
    assert [bytes(r.content) for r in found] == [b"abc"]
    with shards.opened(found[0].path) as file:
        assert file.read() == b"abc"
