"""Writing results: whole tables, country partitions and delimited exports.

All data is encoded and compressed by executors.  The only work done from
the driver is file-system metadata (listing, renaming, deleting our own
staging folders) and, for a single-file export, the concatenation of
already-compressed parts, which is a server-side ``concat`` where the file
system supports it.
"""

from __future__ import annotations

import gzip
import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

# CSV settings shared by every export: pipe-delimited, gzip, NULL as an empty
# field, quotes doubled, nothing trimmed.
CSV_OPTIONS = {
    "sep": "|",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "compression": "gzip",
    "lineSep": "\n",
}

# Text the reader gives an unquoted empty field (never found in data).
NULL_MARKER = "\u0000null\u0000"


# --- file system ---------------------------------------------------------

class FileSystem:
    """Thin access to the Hadoop file system that holds ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        jvm = spark.sparkContext._jvm
        self._jvm = jvm
        self._gateway = spark.sparkContext._gateway
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._fs = jvm.org.apache.hadoop.fs.Path(path).getFileSystem(self._conf)

    def path(self, p: str):
        return self._jvm.org.apache.hadoop.fs.Path(p)

    def exists(self, p: str) -> bool:
        return bool(self._fs.exists(self.path(p)))

    def list_dirs(self, p: str) -> list[str]:
        if not self.exists(p):
            return []
        return sorted(s.getPath().getName() for s in self._fs.listStatus(self.path(p))
                      if s.isDirectory())

    def list_files(self, p: str, suffix: str = "") -> list[str]:
        if not self.exists(p):
            return []
        return sorted(s.getPath().toString() for s in self._fs.listStatus(self.path(p))
                      if s.isFile() and s.getPath().getName().endswith(suffix)
                      and not s.getPath().getName().startswith((".", "_")))

    def mkdirs(self, p: str) -> None:
        self._fs.mkdirs(self.path(p))

    def rename(self, src: str, dst: str) -> bool:
        return bool(self._fs.rename(self.path(src), self.path(dst)))

    def publish(self, src: str, dst: str) -> None:
        """Rename ``src`` to ``dst``, replacing an existing ``dst`` in one step."""
        jvm = self._jvm
        ctx = jvm.org.apache.hadoop.fs.FileContext.getFileContext(self.path(dst).toUri(), self._conf)
        opts = self._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
        opts[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
        ctx.rename(self.path(src), self.path(dst), opts)

    def delete(self, p: str) -> None:
        self._fs.delete(self.path(p), True)

    def write_bytes(self, p: str, data: bytes) -> None:
        out = self._fs.create(self.path(p), True)
        try:
            out.write(bytearray(data))
        finally:
            out.close()

    def concat(self, target: str, parts: list[str]) -> None:
        """Concatenate files into ``target`` (a new file).

        Uses the file system's own ``concat`` (a metadata operation on HDFS)
        when it is supported; otherwise streams the bytes part by part through
        a Hadoop output stream, never into Python memory.
        """
        tgt = self.path(target)
        if len(parts) > 1:
            try:
                first = self.path(parts[0])
                arr = self._gateway.new_array(self._jvm.org.apache.hadoop.fs.Path, len(parts) - 1)
                for i, p in enumerate(parts[1:]):
                    arr[i] = self.path(p)
                self._fs.concat(first, arr)
                if not self._fs.rename(first, tgt):
                    raise OSError(f"cannot rename {parts[0]} to {target}")
                return
            except Exception:
                pass
        out = self._fs.create(tgt, True)
        try:
            for p in parts:
                stream = self._fs.open(self.path(p))
                try:
                    self._jvm.org.apache.hadoop.io.IOUtils.copyBytes(stream, out, 1 << 20, False)
                finally:
                    stream.close()
        finally:
            out.close()


def join_path(*parts: str) -> str:
    return "/".join([parts[0].rstrip("/"), *[p.strip("/") for p in parts[1:]]])


# --- tables ----------------------------------------------------------------


def _sql_literal(value) -> str:
    if isinstance(value, bool):
        return "TRUE" if value else "FALSE"
    if isinstance(value, (int, float)):
        return repr(value)
    return "'" + str(value).replace("'", "''") + "'"


def previous_copy(path: str) -> str:
    """Where the version that :func:`replace_table` replaced last is kept, beside the table."""
    parent, name = path.rstrip("/").rsplit("/", 1)
    return join_path(parent, f"_previous-{name}")


def replace_table(df: DataFrame, path: str, partition_by: Iterable[str] = ()) -> None:
    """Replace a whole Parquet table by renaming, keeping one older version beside it.

    The rows are written over the older version first.  Then the two change places; if that
    fails, the table is put back.  So the table is whole at any time, and however often
    it is replaced, it never takes more than twice its room.
    """
    _replace(FileSystem(df.sparkSession, path), path,
             lambda new: df.write.mode("overwrite").partitionBy(*partition_by).parquet(new))


def move_table(spark: SparkSession, written: str, path: str) -> bool:
    """Replace a Parquet table as :func:`replace_table` does, by the files of a folder that this
    run has written on the same file system.

    Nothing is done, and the answer is False, if there is no such folder (no rows were written)
    or if an older version is in the way, which only a write replaces.
    """
    fs = FileSystem(spark, path)
    if not fs.exists(written) or fs.exists(previous_copy(path)):
        return False

    def moved(new: str) -> None:
        if not fs.rename(written, new):
            raise OSError(f"cannot rename {written} to {new}")

    _replace(fs, path, moved)
    return True


def _replace(fs: FileSystem, path: str, put: Callable[[str], None]) -> None:
    """``put`` brings the new version to the folder it is given, which then changes places with the table."""
    new = previous_copy(path)
    aside = f"{new}-{uuid.uuid4().hex[:12]}"
    own = not fs.exists(new)
    try:
        put(new)
        existed = fs.exists(path)
        if existed and not fs.rename(path, aside):
            raise OSError(f"cannot set {path} aside")
        try:
            if not fs.rename(new, path):
                raise OSError(f"cannot rename {new} to {path}")
        except Exception:
            if existed and not fs.rename(aside, path):
                raise OSError(f"cannot put {path} back; it is kept as {aside}")
            raise
    except Exception:
        if own:
            fs.delete(new)
        raise
    if existed and not fs.rename(aside, new):
        raise OSError(f"{path} is replaced, but its older version is kept as {aside}")


def replace_partitions(df: DataFrame, path: str, column: str, values: Iterable) -> None:
    """Replace exactly the chosen partitions of a table partitioned by ``column``.

    The chosen values' rows are written in one pass with a dynamic partition
    overwrite, which replaces the partitions that receive rows and leaves all
    others.  Rows per value are counted during that write, and a chosen value
    with no new rows is then cleared, so its old rows do not survive.
    """
    spark = df.sparkSession
    values = list(dict.fromkeys(values))
    if not FileSystem(spark, path).exists(path):
        df.where(F.lit(False)).write.partitionBy(column).parquet(path)
    if not values:
        return
    seen = Observation(f"replace_{uuid.uuid4().hex[:12]}")
    counts = [F.count_if(F.col(column) == F.lit(v)).alias(f"n{i}") for i, v in enumerate(values)]
    (df.where(F.col(column).isin(values)).observe(seen, *counts)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(column).parquet(path))
    got = seen.get
    empty = [(v,) for i, v in enumerate(values) if not got.get(f"n{i}")]
    clear_partitions(spark, path, df, [column], empty)


def replace_countries(df: DataFrame, path: str, countries: Iterable[str],
                      column: str = "country") -> None:
    """Replace exactly the chosen countries' partitions of a country-partitioned
    table, clearing chosen countries whose new result is empty."""
    replace_partitions(df, path, column, countries)


def clear_partitions(spark: SparkSession, path: str, schema_of: DataFrame, columns: list[str],
                     partitions: Iterable[tuple]) -> None:
    """Empty the named partitions (value tuples over ``columns``) of a table
    laid out like ``schema_of``, through static-partition overwrites with no
    rows; other partitions stay untouched."""
    partitions = list(partitions)
    if not partitions:
        return
    view = f"tillroll_target_{uuid.uuid4().hex[:12]}"
    source = f"tillroll_source_{uuid.uuid4().hex[:12]}"
    data_cols = [c for c in schema_of.columns if c not in columns]
    schema_ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in
                           schema_of.select(*data_cols, *columns).schema.fields)
    parts = ", ".join(f"`{c}`" for c in columns)
    spark.sql(f"CREATE TABLE {view} ({schema_ddl}) USING parquet "
              f"PARTITIONED BY ({parts}) LOCATION '{path}'")
    spark.createDataFrame([], schema_of.schema).createOrReplaceTempView(source)
    try:
        cols = ", ".join(f"`{c}`" for c in data_cols)
        for values in partitions:
            spec = ", ".join(f"`{c}` = {_sql_literal(str(v))}" for c, v in zip(columns, values))
            spark.sql(f"INSERT OVERWRITE TABLE {view} PARTITION ({spec}) SELECT {cols} FROM {source}")
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {view}")
        spark.catalog.dropTempView(source)


def stage_rows(df: DataFrame, path: str) -> tuple[str, DataFrame]:
    """Write ``df`` to a new staging folder inside the table at ``path``
    (hidden from readers by its leading underscore) and read it back."""
    staging = join_path(path, f"_staging-{uuid.uuid4().hex[:12]}")
    df.write.mode("overwrite").parquet(staging)
    return staging, df.sparkSession.read.parquet(staging)


def publish_staged(staged: DataFrame, staging: str, path: str, columns: list[str],
                   only: tuple | None = None) -> None:
    """Replace the partitions the staged rows fall in, then remove the staging
    folder made by :func:`stage_rows`.

    Rows are rebalanced on the partition columns first, so each partition is
    written by few tasks (few files) while adaptive execution still splits a
    hot partition across several tasks.  If all rows fall in one partition, its
    values can be given as ``only``: Spark then writes the rows as they come, without
    a shuffle and without a sort by partition, which would hold a task's rows in memory or spill them."""
    if only:
        rows = staged.withColumns({c: F.lit(value).cast(staged.schema[c].dataType) for c, value in zip(columns, only)})
    else:
        rows = staged.hint("rebalance", *columns)
    (rows.write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(*columns).parquet(path))
    FileSystem(staged.sparkSession, staging).delete(staging)


# --- delimited exports -----------------------------------------------------

def write_shards(df: DataFrame, path: str) -> None:
    """Headerless, pipe-delimited gzip CSV shards, one per task, in one folder."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).option("header", "false").csv(path)


def header_line(columns: Iterable[str]) -> str:
    return "|".join(columns) + "\n"


def assemble_single_file(spark: SparkSession, shards: str, target: str,
                         columns: list[str]) -> None:
    """Publish one gzip file: a header member followed by the shards' members.

    The file is built under a temporary name and renamed when complete, so
    it appears under ``target`` only whole.
    """
    fs = FileSystem(spark, target)
    parts = fs.list_files(shards, ".csv.gz")
    token = uuid.uuid4().hex[:12]
    header = join_path(shards, f"_header-{token}.csv.gz")
    fs.write_bytes(header, gzip.compress(header_line(columns).encode("utf-8")))
    parent = target.rsplit("/", 1)[0]
    pending = join_path(parent, f".{target.rsplit('/', 1)[1]}.{token}.inprogress")
    fs.concat(pending, [header, *parts])
    fs.publish(pending, target)


def write_single_file(df: DataFrame, target: str, staging: str | None = None) -> int:
    """Deliver ``df`` as one ``.csv.gz`` with exactly one header line.

    Executors encode and compress the shards in parallel; the header is
    a separate gzip member placed first.  The row count is observed during
    the write itself.  The staging folder is removed only after the final
    file is published.  Returns the number of data rows.
    """
    spark = df.sparkSession
    staging = staging or f"{target}._staging"
    seen = Observation(f"export_{uuid.uuid4().hex[:12]}")
    write_shards(df.observe(seen, F.count(F.lit(1)).alias("rows")), staging)
    rows = int(seen.get["rows"])
    assemble_single_file(spark, staging, target, df.columns)
    FileSystem(spark, staging).delete(staging)
    return rows


def read_delimited(spark: SparkSession, path: str, schema, header: bool) -> DataFrame:
    """Decode an export with the table's schema."""
    # A quoted empty field is the empty string; an unquoted empty field is
    # NULL.  The parser gives an unquoted empty field the ``nullValue`` text,
    # so a marker that no data holds keeps the two apart.
    return (spark.read.options(**{**CSV_OPTIONS, "emptyValue": "", "nullValue": NULL_MARKER})
            .option("header", str(header).lower())
            .option("multiLine", "true").option("enforceSchema", "true")
            .schema(schema).csv(path))
