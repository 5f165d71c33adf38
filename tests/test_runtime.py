from types import SimpleNamespace

import pytest

from ledgerspark.runtime import (
    SHARED_FOLDER_SETTING,
    configured,
    materialize,
    new_scratch_folder,
    scratch_scope,
    temporary_table,
    use_tuned_settings,
)
from tests.support.sessions import local_path


def fake_cluster_session(**conf):
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(sparkContext=context, conf=conf)


def local_files(df):
    return [local_path(uri) for uri in df.inputFiles()]


def test_scratch_folder_is_under_configured_shared_folder():
    session = fake_cluster_session(**{SHARED_FOLDER_SETTING: "hdfs:///shared/"})
    assert new_scratch_folder(session, "step").path.startswith("hdfs:///shared/step-")


def test_scratch_folder_raises_on_cluster_without_shared_folder():
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        new_scratch_folder(fake_cluster_session(), "step")


def test_materialized_rows_are_read_back_from_files(spark):
    df = materialize(spark.range(5))
    assert df.count() == 5
    assert local_files(df)


def test_scratch_scope_removes_only_files_materialized_inside_it(spark):
    unscoped_files = local_files(materialize(spark.range(5)))
    with scratch_scope():
        with scratch_scope(keep_last=True):
            intermediate_files, final_files = (
                local_files(materialize(spark.range(5))) for _ in range(2)
            )
        assert all(file.exists() for file in final_files) and not any(
            file.exists() for file in intermediate_files
        )
    assert all(file.exists() for file in unscoped_files) and not any(
        file.exists() for file in final_files
    )


def test_temporary_table_is_removed_on_error(spark):
    with pytest.raises(KeyError), temporary_table(spark.range(5)) as df:
        files = local_files(df)
        assert files and all(file.exists() for file in files)
        raise KeyError
    assert not any(file.parent.exists() for file in files)


def test_tuned_settings_respect_user_overrides_and_are_reverted(spark):
    user_key = "spark.sql.files.maxPartitionBytes"
    unset_key = "spark.sql.files.minPartitionNum"
    with configured(spark, {user_key: "1000"}):
        with use_tuned_settings(spark, {user_key: "2000", unset_key: "3"}):
            assert (spark.conf.get(user_key), spark.conf.get(unset_key)) == (
                "1000",
                "3",
            )
        assert (spark.conf.get(user_key), spark.conf.get(unset_key, None)) == (
            "1000",
            None,
        )
