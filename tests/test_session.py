"""Work tables that a job no longer needs are removed, and nothing else."""

from __future__ import annotations

import pytest

from docketframe.session import materialize, only_last_table


def folder_of(table):
    (file, *_) = table.inputFiles()
    return file.rsplit("/", 1)[0]


def exists(spark, folder):
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path)


def test_only_the_last_table_stays(spark):
    before = materialize(spark.range(3), "before")
    with only_last_table(spark):
        with only_last_table(spark):
            folders = [folder_of(materialize(spark.range(n), "step")) for n in (1, 2)]
        assert [exists(spark, f) for f in folders] == [False, True]
        last = materialize(spark.range(5), "last")
    assert not exists(spark, folders[1])
    assert (before.count(), last.count()) == (3, 5)


def test_after_an_error_all_tables_stay(spark):
    with pytest.raises(ValueError), only_last_table(spark):
        folders = [folder_of(materialize(spark.range(n), "step")) for n in (1, 2)]
        raise ValueError
    assert all(exists(spark, f) for f in folders)
