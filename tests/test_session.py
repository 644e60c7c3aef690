"""Session sizing helper."""

from encore.session import scale_settings


def test_scale_settings_size_shuffles_by_cores():
    tb = 1024 ** 4
    big = scale_settings(100 * tb, executor_cores=8, executors=1000)
    assert int(big["spark.sql.shuffle.partitions"]) == 32_000
    assert int(big["spark.sql.files.maxPartitionBytes"]) > 512 * 1024 ** 2
    small = scale_settings(10 * 1024 ** 2, executor_cores=8, executors=1)
    assert int(small["spark.sql.shuffle.partitions"]) == 32
    assert small["spark.sql.adaptive.skewJoin.enabled"] == "true"


def test_model_folders_are_kept_apart_per_source(spark):
    from encore.session import model_dir
    a, b = model_dir(spark, "/data/a"), model_dir(spark, "/data/b")
    assert a != b and model_dir(spark, "/data/a/") == a
    spark.conf.set("encore.model.dir", "/somewhere/model")
    try:
        assert model_dir(spark, "/data/a") == "/somewhere/model"
    finally:
        spark.conf.unset("encore.model.dir")
