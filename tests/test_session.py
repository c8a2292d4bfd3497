"""The shared folder for written tables comes from the session and does not change between calls."""

from tablecraft.session import ensure_checkpoint_dir, shared_dir, table_path


def test_checkpoint_folder_is_stable_and_holds_written_tables(spark):
    first = ensure_checkpoint_dir(spark)
    assert first and ensure_checkpoint_dir(spark) == first
    folder = shared_dir(spark)
    assert folder and not folder.endswith("/")
    assert table_path(spark, "calls_clean") == f"{folder}/tablecraft/calls_clean"
