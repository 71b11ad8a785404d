"""Work folders live under the session's shared checkpoint folder, one new folder per run."""

from parcelmart.session import checkpoint_folder, work_folder


def test_work_folders_are_new_and_under_the_checkpoint_folder(spark):
    base = checkpoint_folder(spark)
    assert base == spark.sparkContext.getCheckpointDir()
    a, b = work_folder(spark, "job"), work_folder(spark, "job")
    assert a != b and a.startswith(base) and b.startswith(base)
