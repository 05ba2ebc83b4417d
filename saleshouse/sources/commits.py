"""Files that exactly one of several writers can create, on any file system that Spark writes to."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _path(spark: SparkSession, path: str):
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where, where.getFileSystem(spark._jsc.hadoopConfiguration())


def file_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the files in a folder; none if it does not exist."""
    where, files = _path(spark, folder)
    return [f.getPath().getName() for f in files.listStatus(where)] if files.exists(where) else []


def create_once(spark: SparkSession, path: str, text: str) -> bool:
    """Creates a file with its whole content, or returns False if another writer has created it first.

    The content is written under a name of its own and then takes the path: by a link on local disks, elsewhere by
    a rename that does not overwrite.  Both are one step of the file system, so readers never see a part of
    the content.  Object stores without such a rename cannot hold a log that several jobs write at once."""
    where, files = _path(spark, path)
    own = spark._jvm.org.apache.hadoop.fs.Path(where.getParent(), f"_{uuid.uuid4().hex}")
    stream = files.create(own, False)
    stream.write(bytearray(text.encode()))
    stream.close()
    jvm = spark._jvm
    try:
        if files.getUri().getScheme() == "file":
            paths = [jvm.java.nio.file.Paths.get(p.toUri().getPath(), spark.sparkContext._gateway.new_array(jvm.java.lang.String, 0)) for p in (where, own)]
            jvm.java.nio.file.Files.createLink(*paths)
        else:
            none = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 0)
            jvm.org.apache.hadoop.fs.FileContext.getFileContext(files.getUri(), spark._jsc.hadoopConfiguration()).rename(own, where, none)
    except Exception:
        if files.exists(where):
            return False
        raise
    finally:
        files.delete(own, False)
    return True
