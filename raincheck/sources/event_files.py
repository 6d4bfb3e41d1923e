"""Read and write the archive of event files in nested folders.

A file's ``path`` is relative to the archive root. Each is either a regular file or, if written by Spark, a partition
directory ``folder=<its folder>/file=<its name>`` of part files, so that no single task has to write a large file.
Long folder paths are split across extra levels ``more1=``, ``more2=``, etc., because file systems limit name length.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from raincheck.sources.folders import Folder, literal_path
from raincheck.sources.inputs import FILE_STREAM_OPTIONS

PENDING_FILE_NAME = "parsed_events.tsv"

_MAX_PATH_SEGMENT_LENGTH = 60
_URI = "_metadata.file_path"
_IS_PART = f"contains({_URI}, '/file={PENDING_FILE_NAME}/')"


def is_pending_file(path_col: str) -> Column:
    """Check whether a file's name marks it as ready to load. Other names mark processed or partially written files."""
    return F.substring_index(path_col, "/", -1) == PENDING_FILE_NAME


def write_archive(
    lines: DataFrame, archive: str, partition_cols: Sequence[str] = ()
) -> None:
    """Write ``(path, line_no, line)`` rows as a new archive, with ``partition_cols`` as the top-level partitions."""
    with_file_name = lines.withColumn("file", F.substring_index("path", "/", -1))
    folder = F.expr("left(path, length(path) - length(file))")
    offsets = range(
        0,
        with_file_name.agg(F.max(F.length(folder))).first()[0] or 1,
        _MAX_PATH_SEGMENT_LENGTH,
    )
    segments = {
        f"more{index}" if index else "folder": F.concat(
            F.lit("/"), F.substring(folder, offset + 1, _MAX_PATH_SEGMENT_LENGTH)
        )
        for index, offset in enumerate(offsets)
    }
    all_partition_cols = [*partition_cols, *segments, "file"]
    with_segments = with_file_name.withColumns(segments)
    sorted_lines = with_segments.orderBy(*all_partition_cols, "line_no").select(
        *all_partition_cols, "line"
    )
    sorted_lines.write.partitionBy(*all_partition_cols).text(archive)


def list_pending_files(spark: SparkSession, archive: str) -> DataFrame:
    """List each pending file's ``path`` and the ``source`` to read it from, without opening any files."""
    listing = spark.read.load(
        _build_archive_glob(spark, archive), "binaryFile", recursiveFileLookup=True
    )
    source = _url_decode_sql(
        f"if({_IS_PART}, regexp_replace({_URI}, '/[^/]*$', ''), {_URI})"
    )
    return (
        _select_from_pending_files(listing, archive, f"{source} AS source")
        .groupBy("path")
        .agg(F.min("source").alias("source"))
    )


def read_lines(
    spark: SparkSession, archive: str, sources: Iterable[str] | None = None
) -> DataFrame:
    """Read ``(path, line)`` rows from all pending files, or only the given ``sources`` from ``list_pending_files``."""
    paths = (
        _build_archive_glob(spark, archive)
        if sources is None
        else [literal_path(source) for source in sources]
    )
    return _select_from_pending_files(
        spark.read.text(paths, recursiveFileLookup=True), archive, "value AS line"
    )


def stream_lines(spark: SparkSession, archive: str) -> DataFrame:
    """Stream ``(path, line)`` rows from pending files. New hidden folders are only picked up after a restart."""
    scan = spark.readStream.options(**FILE_STREAM_OPTIONS).text(
        _build_archive_glob(spark, archive)
    )
    return _select_from_pending_files(scan, archive, "value AS line")


def _build_archive_glob(spark: SparkSession, archive: str) -> str:
    """Build a glob for the archive and its hidden folders, which Spark skips unless they are listed explicitly."""
    hidden_paths = [
        literal_path(path).replace(",", r"\,")
        for path in Folder(spark, archive).hidden_folders()
    ]
    return (
        f"{literal_path(archive)}/{{{','.join(['.', *hidden_paths])}}}"
        if hidden_paths
        else literal_path(archive)
    )


def _select_from_pending_files(
    scan: DataFrame, archive: str, column_expr: str
) -> DataFrame:
    """Select ``path`` and ``column_expr`` from the rows of pending files. Spark prunes other files without opening them.

    The path is computed for every line, so it uses plain string functions and URL-decodes only when necessary.
    """
    regular_path = _url_decode_sql(
        f"substr({_URI}, {len(Folder(scan.sparkSession, archive).uri) + 2})"
    )
    # Folder names are encoded twice: once as a partition value and again in the URI.
    segments = (
        f"substring_index(substring_index({_URI}, '/folder=%252F', -1), '/file=', 1)"
    )
    encoded_folder = f"if(contains({_URI}, '/more1='), regexp_replace({segments}, '/more[0-9]+=%252F', ''), {segments})"
    folder = _url_decode_sql(f"replace({encoded_folder}, '%252F', '/')", times=2)
    pending = scan.filter(f"_metadata.file_name = '{PENDING_FILE_NAME}' OR {_IS_PART}")
    return pending.selectExpr(
        f"if({_IS_PART}, {folder} || '{PENDING_FILE_NAME}', {regular_path}) AS path",
        column_expr,
    )


def _url_decode_sql(expr: str, times: int = 1) -> str:
    decoded = expr
    for _ in range(times):
        decoded = f"url_decode(replace({decoded}, '+', '%2B'))"
    return f"if(contains({expr}, '%'), {decoded}, {expr})"
