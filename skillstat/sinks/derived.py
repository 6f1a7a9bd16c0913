"""Derived tables: expensive intermediate results written once per input.

A derived table lives below the shared work folder under its name and a
fingerprint of the input files it was computed from.  While the inputs are
unchanged every job reads the written table; when an input file changes the
fingerprint changes and the table is rebuilt.  This is how archives are
unpacked once, however many reports read them.

Where each input file can be worked on alone, ``derived_by_file`` keeps what
was made of it: a new file costs only its own work.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from .. import fs
from ..session import work_dir


# Raised with every change to what a parser returns, so that tables written by older code are not reused.
PARSER_VERSION = 4


def derived_path(spark: SparkSession, name: str, inputs: Sequence[str]) -> str:
    return f"{work_dir(spark)}/derived/{name}-{PARSER_VERSION}/{fs.fingerprint(spark, list(inputs))}"


def derived_table(spark: SparkSession, name: str, inputs: Sequence[str],
                  build: Callable[[], DataFrame] | None = None,
                  write: Callable[[str], None] | None = None) -> DataFrame:
    """Read derived table ``name`` of ``inputs``, writing it first if missing.

    Pass ``build`` (a DataFrame to write as Parquet) or ``write`` (a function
    that writes Parquet to the given path itself).
    """
    path = derived_path(spark, name, inputs)
    if not fs.exists(spark, f"{path}/_SUCCESS"):
        publish(spark, path, write or (lambda target: build().write.parquet(target)))
    return spark.read.parquet(path)


def publish(spark: SparkSession, path: str, write: Callable[[str], None]) -> None:
    """Write a folder under a private temporary name, then rename it to ``path``.

    If another job published ``path`` first, its result is kept and this
    job's copy is removed, so readers never see a half-written folder.
    """
    tmp = f"{path}.tmp-{uuid.uuid4().hex}"
    write(tmp)
    fs.mkdirs(spark, path.rsplit("/", 1)[0])
    # A rename onto an existing folder would move this copy inside it, so an
    # existing result is checked first and kept.
    if fs.exists(spark, path) or not fs.rename(spark, tmp, path):
        fs.delete(spark, tmp)


def derived_by_file(spark: SparkSession, name: str, path: str, build: Callable[[DataFrame], DataFrame] | None = None,
                    source: DataFrame | None = None, land: Callable[[DataFrame, str], object] | None = None) -> DataFrame:
    """Read the Parquet table at ``path`` through ``build``, which is applied to each input file once.

    ``build`` must treat every row by itself.  Each call handles the files
    that no earlier call has seen, in one batch.  A batch counts while all its
    files are unchanged; otherwise those that are left are handled anew.  Pass
    as ``source`` what this function returned for ``path`` to work on that, or
    ``land`` instead of ``build`` to write the rows to a given path itself.
    """
    home = f"{work_dir(spark)}/derived/{name}-{PARSER_VERSION}/{hashlib.sha1(path.encode()).hexdigest()[:20]}"
    fresh = ({f"{location}|{length}|{changed}": location for location, length, changed in fs.data_files(spark, path)}
             if source is None else {location: location for location in source.inputFiles()})
    batches = []
    for batch in fs.list_names(spark, home):
        if ".tmp-" not in batch and fs.exists(spark, f"{home}/{batch}/files.txt"):
            seen = fs.read_text(spark, f"{home}/{batch}/files.txt").splitlines()
            if all(file in fresh for file in seen):
                batches.append(f"{home}/{batch}/rows")
                for file in seen:
                    del fresh[file]
    if fresh or not batches:
        listed = "\n".join(sorted(fresh))
        target = f"{home}/{hashlib.sha1(listed.encode()).hexdigest()[:20]}"

        def write(folder: str) -> None:
            rows = spark.read.parquet(*sorted(fresh.values())) if fresh else source or spark.read.parquet(path)
            if land:
                land(rows, f"{folder}/rows")
            else:
                build(rows).write.parquet(f"{folder}/rows")
            fs.write_text(spark, f"{folder}/files.txt", listed)

        publish(spark, target, write)
        batches.append(f"{target}/rows")
    return spark.read.parquet(*batches)
