"""Small file-system helpers over Hadoop's FileSystem API.

Commit markers, manifests and renames go through the JVM's FileSystem so the
same code works on a local disk, HDFS or an object store connector.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def mkdirs(spark: SparkSession, path: str) -> None:
    fs, p = _fs_and_path(spark, path)
    fs.mkdirs(p)


def rename(spark: SparkSession, src: str, dst: str) -> bool:
    fs, s = _fs_and_path(spark, src)
    _, d = _fs_and_path(spark, dst)
    return bool(fs.rename(s, d))


def write_text(spark: SparkSession, path: str, text: str, overwrite: bool = False) -> None:
    fs, p = _fs_and_path(spark, path)
    out = fs.create(p, overwrite)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = _fs_and_path(spark, path)
    stream = fs.open(p)
    try:
        jvm = spark.sparkContext._jvm
        data = jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
    finally:
        stream.close()
    return bytes(data).decode("utf-8")


def list_names(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(p))


def delete(spark: SparkSession, path: str, recursive: bool = True) -> None:
    """Delete a path this process created earlier in the same run."""
    fs, p = _fs_and_path(spark, path)
    fs.delete(p, recursive)


def commit_text(spark: SparkSession, path: str, text: str) -> None:
    """Write ``text`` to ``path`` atomically: temporary name, then rename.

    Fails if ``path`` already exists, so two writers cannot both commit.
    """
    tmp = f"{path}.tmp-{spark.sparkContext.applicationId}"
    write_text(spark, tmp, text, overwrite=True)
    if not rename(spark, tmp, path):
        delete(spark, tmp, recursive=False)
        raise FileExistsError(path)


def data_files(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    """Location, length and modification time of every data file below ``path`` (or of the file itself)."""
    fs, p = _fs_and_path(spark, path)
    found, files = [], fs.listFiles(p, True)
    while files.hasNext():
        status = files.next()
        if status.getPath().getName()[0] not in "_.":
            found.append((status.getPath().toString(), status.getLen(), status.getModificationTime()))
    return sorted(found)


def total_length(spark: SparkSession, files: list[str]) -> int:
    """Bytes of the files together, as a DataFrame names them (``inputFiles``); each folder is listed once."""
    jvm, total, named = spark.sparkContext._jvm, 0, {}
    for file in files:
        folder, _, name = file.rpartition("/")
        named.setdefault(folder, set()).add(name)
    for folder, names in named.items():
        jpath = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(folder))
        fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        total += sum(status.getLen() for status in fs.listStatus(jpath)
                     if status.getPath().toUri().getRawPath().rpartition("/")[2] in names)
    return total


def fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """A digest of every file below ``paths`` (name, length, modification time).

    Changes whenever an input file is added, removed or rewritten.
    """
    import hashlib

    digest = hashlib.sha1()
    for path in paths:
        fs, p = _fs_and_path(spark, path)
        it = fs.listFiles(p, True)
        entries = []
        while it.hasNext():
            st = it.next()
            entries.append(f"{st.getPath().toString()}|{st.getLen()}|{st.getModificationTime()}")
        for e in sorted(entries):
            digest.update(e.encode("utf-8"))
    return digest.hexdigest()[:20]
