"""Reading and writing lake tables.

Tables are folders addressed by path.  Parquet is the default format; a
cluster with the Delta Lake connector can pass ``fmt="delta"``.  Reads always
declare the schema, so ``fecha=2024-07-01/hora=07`` keeps both partition keys
as text.

A plain Parquet table is all that its folder holds.  A table that was replaced,
upserted, compacted or appended to in named batches is a list of folders: each
such write adds a ``version=...`` folder and then a list ``_current-<number>``
one higher than the last.  Readers take the highest, so they see the old rows or
the new ones, and a write that fails changes nothing.  Of two writers at once the
second finds its number taken and fails.  Read such tables with ``read_table``:
other tools see the files of all versions.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence, Set
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate
from operator import and_
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from climalake import schemas
from climalake.session import scratch_path

CURRENT = "_current-"
VERSION = "version"
# Marks the lines of a list that name batches rather than folders.
BATCH = "batch "


@dataclass(frozen=True)
class Listing:
    """What a listed table consists of: folders relative to it, and the named batches it has taken in."""

    number: int
    folders: tuple[str, ...]
    batches: frozenset[str]


class ConcurrentWrite(RuntimeError):
    """Another write changed the table in the meantime."""


class SchemaMismatch(ValueError):
    """A write whose columns or types differ from the table's."""


class EmptySnapshot(ValueError):
    """An overwrite that would leave a dimension table empty."""


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath))


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a staging folder this library created earlier in the same run."""
    fs, hpath = _fs_path(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)


def table_exists(spark: SparkSession, path: str) -> bool:
    """A table exists when its folder holds at least one data file, a list of folders or a commit log."""
    if not path_exists(spark, path):
        return False
    if listing(spark, path) or path_exists(spark, f"{path}/_delta_log"):
        return True
    fs, hpath = _fs_path(spark, path)
    it = fs.listFiles(hpath, True)
    while it.hasNext():
        if not it.next().getPath().getName().startswith(("_", ".")):
            return True
    return False


def _found(spark: SparkSession, path: str, pattern: str) -> list[str]:
    """Files and folders below a table that match a pattern, relative to the table."""
    fs, glob = _fs_path(spark, f"{path}/{pattern}")
    return ["/".join(str(x.getPath()).split("/")[-pattern.count("/") - 1 :]) for x in fs.globStatus(glob) or []]


def listing(spark: SparkSession, path: str) -> Listing | None:
    """The newest list of a table's folders; None when the table is all that its own folder holds."""
    newest = max(_found(spark, path, f"{CURRENT}*"), default=None)
    if newest is None:
        return None
    fs, file = _fs_path(spark, f"{path}/{newest}")
    stream = fs.open(file)
    try:
        lines = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8").split("\n")[:-1]
    finally:
        stream.close()
    folders = tuple(x for x in lines if not x.startswith(BATCH))
    return Listing(int(newest.removeprefix(CURRENT)), folders, frozenset(x.removeprefix(BATCH) for x in lines if x.startswith(BATCH)))


def _switch(
    spark: SparkSession, path: str, before: Listing | None, folders: list[str], batch: str | None = None,
    withdrawn: Set[str] = frozenset(),
) -> None:
    """Make the folders the table's content, in one step for readers, unless the table has changed since ``before``."""
    number, batches = (before.number + 1, before.batches - withdrawn) if before else (1, frozenset())
    lines = [*sorted(folders), *(f"{BATCH}{x}" for x in sorted(batches | ({batch} if batch else set())))]
    jvm = spark.sparkContext._jvm
    fs, draft = _fs_path(spark, f"{path}/_draft-{uuid.uuid4().hex}")
    out = fs.create(draft)
    out.write("".join(f"{x}\n" for x in lines).encode())
    out.close()
    # A rename that may not overwrite.
    options = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 0)
    files = jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), spark._jsc.hadoopConfiguration())
    try:
        files.rename(fs.makeQualified(draft), fs.makeQualified(_fs_path(spark, f"{path}/{CURRENT}{number:08d}")[1]), options)
    except Py4JJavaError as error:
        fs.delete(draft, False)
        if "FileAlreadyExists" in error.java_exception.getClass().getName():
            raise ConcurrentWrite(f"{path} was changed by another write") from error
        raise


def _listed(spark: SparkSession, path: str) -> Listing | None:
    """The table's list; a plain table gets one of what it holds, so that readers don't see new versions too early."""
    current = listing(spark, path)
    if current is None and path_exists(spark, path):
        held = [x for x in _found(spark, path, "*") if not x.startswith(("_", ".", f"{VERSION}="))]
        _switch(spark, path, None, held)
        return listing(spark, path)
    return current


def _add_version(df: DataFrame, path: str, partition_by: tuple[str, ...]) -> list[str]:
    """Write rows beside a table's current ones; returns the new folder, which no reader sees yet."""
    folder = f"{VERSION}={uuid.uuid4().hex}"
    writer = (df.hint("rebalance", *partition_by[:1]) if partition_by else df).write
    (writer.partitionBy(*partition_by) if partition_by else writer).parquet(f"{path}/{folder}")
    # A partitioned write without rows leaves no data file, which readers can't take a schema from.
    return [folder] if not partition_by or _found(df.sparkSession, path, f"{folder}/{partition_by[0]}=*") else []


def partition_folders(spark: SparkSession, path: str, keys: tuple[str, ...]) -> dict[str, list[str]]:
    """The folders of single partitions below each listed folder; of a plain table, below those of its first key."""
    current = listing(spark, path)
    listed = current.folders if current else _found(spark, path, f"{keys[0]}=*")
    out = {}
    for folder in listed:
        rest = "".join(f"/{k}=*" for k in keys if f"/{k}=" not in f"/{folder}")
        out[folder] = _found(spark, path, folder + rest) if rest else [folder]
    return out


def partition_value(folder: str, key: str) -> str:
    return next(unquote(x.partition("=")[2]) for x in folder.split("/") if x.startswith(f"{key}="))


def _without(folders: dict[str, list[str]], gone: Callable[[str], bool]) -> list[str]:
    """The folders less some partitions; a listed folder that keeps all of its own stays one entry."""
    out = set()
    for listed, partitions in folders.items():
        dropped = {x for x in partitions if gone(x)}
        above = {x: [*accumulate(x.split("/"), "{}/{}".format)][listed.count("/") :] for x in partitions}
        torn = {folder for x in dropped for folder in above[x]}
        out |= {next(folder for folder in above[x] if folder not in torn) for x in partitions if x not in dropped}
    return sorted(out)


def _read_folders(spark: SparkSession, path: str, folders: Sequence[str], schema: T.StructType | None, files: bool = False) -> DataFrame:
    """Rows of some folders of a table, those of versions and those written before the table had any.

    With ``files``, each row also has the name and size of its file.
    """
    out = None
    for versions in (True, False):
        paths = [f"{path}/{x}" for x in folders if x.startswith(f"{VERSION}=") == versions]
        if paths:
            reader = spark.read.option("basePath", path)
            if schema:
                reader = reader.schema(T.StructType([*schema.fields, *[T.StructField(VERSION, T.StringType())] * versions]))
            # Paths are patterns to the reader; partition folders escape the characters that patterns use.
            part = reader.parquet(*paths)
            if files:
                part = part.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_size").alias("_bytes"))
            part = part.drop(VERSION)
            out = part if out is None else out.unionByName(part)
    return spark.createDataFrame([], schema or T.StructType()) if out is None else out


def read_table(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Read a table with a declared schema.

    A folder with a ``_delta_log`` is refused as Parquet, since its files
    include rows that later commits replaced.
    """
    if fmt == "parquet":
        if path_exists(spark, f"{path}/_delta_log"):
            raise ValueError(f"{path} is a Delta table; read it with fmt='delta'")
        current = listing(spark, path)
        df = _read_folders(spark, path, current.folders, schema) if current else spark.read.schema(schema).parquet(path)
    else:
        df = spark.read.format(fmt).load(path)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_raw_weather(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return read_table(spark, path, schemas.RAW_WEATHER, fmt)


def read_metadata(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return read_table(spark, path, schemas.METADATA, fmt)


def stored_schema(spark: SparkSession, path: str, fmt: str = "parquet") -> T.StructType | None:
    """Columns and types as stored, with partition keys as text; None when there is no table."""
    if not table_exists(spark, path):
        return None
    if fmt != "parquet":
        return spark.read.format(fmt).load(path).schema
    current = listing(spark, path)
    key = "spark.sql.sources.partitionColumnTypeInference.enabled"
    previous = spark.conf.get(key, "true")
    spark.conf.set(key, "false")
    try:
        # One folder has the columns of all.
        return (_read_folders(spark, path, current.folders[:1], None) if current else spark.read.parquet(path)).schema
    finally:
        spark.conf.set(key, previous)


def _check_schema(batch: T.StructType, stored: T.StructType, what: str) -> None:
    left = sorted((f.name, f.dataType.simpleString()) for f in batch.fields)
    right = sorted((f.name, f.dataType.simpleString()) for f in stored.fields)
    if left != right:
        raise SchemaMismatch(f"{what}: batch columns {left} differ from table columns {right}")


def append_partitioned(
    df: DataFrame,
    path: str,
    partition_by: tuple[str, ...] = ("fecha", "hora"),
    fmt: str = "parquet",
    expected: T.StructType | None = schemas.RAW_WEATHER,
    batch: str | None = None,
) -> None:
    """Append a batch to a table partitioned by ``partition_by``, creating it if needed.

    The batch must match the declared schema and, when the table exists, the
    stored one; otherwise nothing is written.  Appending the same batch twice
    keeps both copies, as an append log does.  The rebalance hint lets adaptive
    execution split large partition keys over several files and merge small ones.
    It names the first key only: the hours of a day are alike and travel in little room.

    With a ``batch`` name, rows and name enter a Parquet table in one step, and a
    batch that the table has taken in before adds nothing.
    """
    spark = df.sparkSession
    if expected is not None:
        _check_schema(df.schema, expected, "append")
        df = df.select(*expected.fieldNames())
    stored = stored_schema(spark, path, fmt)
    if stored is not None and stored.fields:
        _check_schema(df.schema, stored, "append")
    current = listing(spark, path) if fmt == "parquet" else None
    if current or (batch and fmt == "parquet"):
        current = current or _listed(spark, path)
        if not (current and batch in current.batches):
            _switch(spark, path, current, [*(current.folders if current else []), *_add_version(df, path, partition_by)], batch)
        return
    (
        df.hint("rebalance", *partition_by[:1])
        .write.format(fmt)
        .mode("append")
        .partitionBy(*partition_by)
        .save(path)
    )


def stage(df: DataFrame, label: str) -> tuple[DataFrame, str]:
    """Materialise a DataFrame in the shared scratch folder and read it back."""
    spark = df.sparkSession
    staging = scratch_path(spark, label)
    df.write.mode("errorifexists").parquet(staging)
    return spark.read.schema(df.schema).parquet(staging), staging


def overwrite_snapshot(
    df: DataFrame,
    path: str,
    expected: T.StructType = schemas.METADATA,
    fmt: str = "parquet",
) -> int:
    """Replace a dimension table with a fresh snapshot, keeping its schema.

    A snapshot that is empty or whose columns differ from the table's is
    refused, and the old rows stay.  Returns the rows written.
    """
    spark = df.sparkSession
    _check_schema(df.schema, expected, "snapshot")
    stored = stored_schema(spark, path, fmt)
    if stored is not None and stored.fields:
        _check_schema(df.schema, stored, "snapshot")
    staged, staging = stage(df.select(*expected.fieldNames()), "snapshot")
    try:
        rows = staged.count()
        if rows == 0:
            raise EmptySnapshot(f"refusing to replace {path} with an empty snapshot")
        overwrite_with_schema(staged, path, fmt)
    finally:
        remove_own_folder(spark, staging)
    return rows


def _keys(partition_by: str | Sequence[str] | None) -> tuple[str, ...]:
    return (partition_by,) if isinstance(partition_by, str) else tuple(partition_by or ())


def overwrite_with_schema(
    df: DataFrame, path: str, fmt: str = "parquet", partition_by: str | Sequence[str] | None = None
) -> None:
    """Replace a table's rows and schema in one step.

    The old rows stay readable until the new ones are written, and stay for good
    if that fails, so a table may be rebuilt from its own rows.  Their files are
    kept for readers that began before; see ``superseded_folders``.
    """
    spark, keys = df.sparkSession, _keys(partition_by)
    if fmt == "parquet":
        before = _listed(spark, path)
        _switch(spark, path, before, _add_version(df, path, keys))
        return
    writer = df.write.format(fmt).mode("overwrite").option("partitionOverwriteMode", "static")
    (writer.partitionBy(*keys) if keys else writer).option("overwriteSchema", "true").save(path)


def superseded_folders(spark: SparkSession, path: str, keys: tuple[str, ...] = ()) -> list[str]:
    """Version folders, or single partitions of them, that the table no longer consists of.

    Once no reader that began before the last write is left, a retention job may
    delete them.  This library deletes no table data itself.
    """
    current = listing(spark, path)
    if current is None:
        return []
    held = {x for x in current.folders if x.startswith(f"{VERSION}=")}
    versions = _found(spark, path, f"{VERSION}=*")
    whole = [v for v in versions if not any(x == v or x.startswith(f"{v}/") for x in held)]
    partly = {x.split("/")[0] for x in held if "/" in x}
    inside = [p for v in partly for p in _found(spark, path, "/".join([v, *(f"{k}=*" for k in keys)])) if keys]
    return sorted(whole + [p for p in inside if not any(p == x or p.startswith(f"{x}/") for x in held)])


def read_back(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Read a table just written, with its declared schema."""
    return read_table(spark, path, schema, fmt)


def read_raw_range(spark: SparkSession, path: str, desde: str, hasta: str, fmt: str = "parquet") -> DataFrame:
    """Raw hourly rows with ``desde <= fecha <= hasta`` as text.

    The filter is on the ``fecha`` partition key, so a partitioned table only
    lists and reads the folders in range; on a single file it becomes a
    Parquet row-group filter.
    """
    raw = read_raw_weather(spark, path, fmt)
    return raw.where((F.col("fecha") >= F.lit(desde)) & (F.col("fecha") <= F.lit(hasta)))


def upsert_by_key(
    changes: DataFrame,
    path: str,
    keys: list[str],
    schema: T.StructType,
    partition_by: str | Sequence[str] | None = None,
    replaced: DataFrame | None = None,
) -> None:
    """Replace every row of the keys in ``changes`` with the rows of ``changes``.

    Keys absent from the table are inserted; other keys are untouched.
    ``replaced`` (key columns, plus the partition column when partitioned)
    names further keys whose rows are removed even though ``changes`` has none
    for them.  With ``partition_by`` only the partitions that either touches are
    read and written anew; the others keep their files, and a partition left
    without rows goes.  The list of touched partitions (values of the first
    partition column, such as days) is small.  Readers see the table before or
    after the whole change.
    """
    spark, parts = changes.sparkSession, _keys(partition_by)
    changes = changes.select(*schema.fieldNames())
    if not table_exists(spark, path):
        overwrite_with_schema(changes, path, partition_by=parts)
        return
    gone = changes.select(*dict.fromkeys([*keys, *parts[:1]]))
    if replaced is not None:
        gone = gone.unionByName(replaced.select(*gone.columns))
    before = _listed(spark, path)
    scope, untouched = read_table(spark, path, schema), []
    folders = partition_folders(spark, path, parts) if parts else {}
    if parts and all(folders.values()):
        touched = {r[0] for r in gone.select(parts[0]).distinct().collect()}
        scope = scope.where(F.col(parts[0]).isin(list(touched)))
        untouched = _without(folders, lambda x: partition_value(x, parts[0]) in touched)
    kept = scope.join(gone.select(*keys).distinct(), keys, "left_anti")
    _switch(spark, path, before, untouched + _add_version(kept.unionByName(changes), path, parts))


def withdraw_unfinished_moves(spark: SparkSession, source: str, target: str) -> None:
    """Take rows back out of ``target`` whose move from ``source`` stopped before they left it."""
    held, left = listing(spark, target), listing(spark, source)
    if held is None:
        return
    open_ = {x for x in held.batches if x.startswith(f"{VERSION}=")} - (left.batches if left else frozenset())
    if not open_ <= set(held.folders):
        raise ConcurrentWrite(f"{target} was rewritten while a move into it was unfinished")
    if open_:
        _switch(spark, target, held, [x for x in held.folders if x not in open_], withdrawn=open_)


def move_rows(
    rows: DataFrame, source: str, target: str, schema: T.StructType = schemas.RAW_WEATHER,
    partition_by: tuple[str, ...] = ("fecha", "hora"),
) -> None:
    """Move rows of one partitioned table, with all their copies, to another that takes rows from it alone.

    The target takes the rows in first and the source lets them go second, and
    both note the move.  A move that only the target has noted is withdrawn by the
    next one, so a run that stopped can be repeated.  Only partitions that lose
    rows are written anew.
    """
    spark = rows.sparkSession
    withdraw_unfinished_moves(spark, source, target)
    before, held = _listed(spark, source), _listed(spark, target)
    added = _add_version(rows.select(*schema.fieldNames()), target, partition_by)
    if not added:
        return

    touched = {_values(x, partition_by) for x in _found(spark, target, "/".join([*added, *(f"{k}=*" for k in partition_by)]))}
    folders = partition_folders(spark, source, partition_by)
    losing = [x for parts in folders.values() for x in parts if _values(x, partition_by) in touched]
    old = _read_folders(spark, source, losing, schema).alias("old")
    gone = _read_folders(spark, target, added, schema).alias("gone")
    same = reduce(and_, (F.col(f"old.{c}").eqNullSafe(F.col(f"gone.{c}")) for c in schema.fieldNames()))
    kept = _add_version(old.join(gone, same, "left_anti"), source, partition_by)
    left = [*_without(folders, lambda x: _values(x, partition_by) in touched), *kept]
    _hand_over(spark, source, target, before, held, left, added[0])


def _values(folder: str, keys: tuple[str, ...]) -> tuple[str, ...]:
    return tuple(partition_value(folder, k) for k in keys)


def _hand_over(
    spark: SparkSession, source: str, target: str, before: Listing | None, held: Listing | None, left: list[str], added: str
) -> None:
    """Let the target take a version in, then the source consist of what is left to it."""
    _switch(spark, target, held, [*(held.folders if held else []), added], batch=added)
    try:
        _switch(spark, source, before, left, batch=added)
    except ConcurrentWrite:
        withdraw_unfinished_moves(spark, source, target)
        raise


def move_marked_rows(
    spark: SparkSession, source: str, target: str, mark: Callable[[DataFrame], DataFrame], column: str,
    schema: T.StructType = schemas.RAW_WEATHER, partition_by: tuple[str, ...] = ("fecha", "hora"),
) -> None:
    """Move the rows that ``mark`` marks true in a column from one partitioned table to another, as ``move_rows`` does.

    ``mark`` gets all rows of the source and returns them with that column, near
    enough to the order of the partitions that each task writes few of them.  Rows
    that leave and rows that stay are written in one go, so nothing is compared or
    shuffled to tell them apart.  Partitions that lose no row keep their files.
    """
    withdraw_unfinished_moves(spark, source, target)
    before, held = _listed(spark, source), _listed(spark, target)
    version, draft = f"{VERSION}={uuid.uuid4().hex}", f"_draft-{uuid.uuid4().hex}"
    marked = mark(_read_folders(spark, source, before.folders, schema).select(*schema.fieldNames()))
    marked.write.partitionBy(column, *partition_by).parquet(f"{source}/{draft}")
    try:
        below = "/".join(f"{k}=*" for k in partition_by)
        touched = {_values(x, partition_by) for x in _found(spark, source, f"{draft}/{column}=true/{below}")}
        if not touched:
            return
        kept = False
        for folder in _found(spark, source, f"{draft}/{column}=false/{below}"):
            if _values(folder, partition_by) in touched:
                kept = True
            else:
                remove_own_folder(spark, f"{source}/{folder}")
        for value, table in (("true", target), ("false", source))[: 1 + kept]:
            fs, folder = _fs_path(spark, f"{source}/{draft}/{column}={value}")
            fs.mkdirs(_fs_path(spark, table)[1])
            if not fs.rename(folder, _fs_path(spark, f"{table}/{version}")[1]):
                raise OSError(f"{folder} can't be renamed to a folder of {table}")
    finally:
        remove_own_folder(spark, f"{source}/{draft}")
    left = _without(partition_folders(spark, source, partition_by), lambda x: _values(x, partition_by) in touched)
    _hand_over(spark, source, target, before, held, [*left, *[version] * kept], version)


def compact_partitions(
    spark: SparkSession, path: str, schema: T.StructType = schemas.RAW_WEATHER,
    partition_by: tuple[str, ...] = ("fecha", "hora"), target_bytes: int = 128 * 2**20,
) -> DataFrame:
    """Merge the data files of every partition that has more than its size needs.

    Returns the partitions with their files before (``archivos_antes``).  File
    counts and sizes come from the files' footers; only partitions to merge are
    read, and the others keep their files.  All merged partitions change in one
    step for readers.  A partition over ``target_bytes`` is spread over several
    files by a hash of the whole row.
    """
    before = _listed(spark, path)
    found, _ = stage(partition_files(spark, path, schema, partition_by), "partition-files")
    needed = F.greatest(F.lit(1), F.ceil(F.col("bytes") / target_bytes)).cast("int")
    merge = found.withColumn("_files", needed).where(F.col("archivos") > F.col("_files")).select(*partition_by, "_files")
    small = {tuple(r)[:-1] for r in merge.collect()}
    if small:
        folders = partition_folders(spark, path, partition_by)

        def merged(folder: str) -> bool:
            return tuple(partition_value(folder, k) for k in partition_by) in small

        rows = _read_folders(spark, path, [x for held in folders.values() for x in held if merged(x)], schema)
        file = F.pmod(F.xxhash64(*schema.fieldNames()), F.col("_files"))
        rows = rows.join(merge, list(partition_by)).repartition(*partition_by, file).drop("_files")
        folder = f"{VERSION}={uuid.uuid4().hex}"
        rows.select(*schema.fieldNames()).write.partitionBy(*partition_by).parquet(f"{path}/{folder}")
        _switch(spark, path, before, [*_without(folders, merged), folder])
    return found.withColumnRenamed("archivos", "archivos_antes").drop("bytes", "filas")


def partition_files(
    spark: SparkSession, path: str, schema: T.StructType = schemas.RAW_WEATHER, partition_by: tuple[str, ...] = ("fecha", "hora"),
) -> DataFrame:
    """Rows (``filas``), data files (``archivos``) and their ``bytes`` of every partition, from the files' footers."""
    current = listing(spark, path)
    rows = _read_folders(spark, path, current.folders if current else _found(spark, path, f"{partition_by[0]}=*"), schema, files=True)
    files = rows.groupBy(*partition_by, "_file").agg(F.count("*").alias("filas"), F.first("_bytes").alias("bytes"))
    return files.groupBy(*partition_by).agg(
        F.sum("filas").alias("filas"), F.count("*").alias("archivos"), F.sum("bytes").alias("bytes")
    )
