"""Readers that load directory trees of raw files with the schemas of the `landing_files` and `log_lines` tables."""

from pyspark.sql import DataFrame, SparkSession

from tickmend.functions.times import EPOCH

COLLECTOR_TIME_ZONE_KEY = "spark.tickmend.collectorTimeZone"
_LINE_BITS = 31


def _read_directory_tree(
    spark: SparkSession, root: str, *path_columns: str
) -> DataFrame:
    """Return one row per non-empty file, with its text as `body` and its trailing path segments as `path_columns`.

    One of the segments must be `day`, formatted yyyyMMdd; files outside such a directory are ignored. Spark pushes
    file metadata filters down to the file listing, so filtering on `feed` or the day opens only matching files.
    """
    source_columns = {
        column: "_metadata.file_path" if column in ("feed", "day") else "path"
        for column in path_columns
    }
    indexed_columns = enumerate(path_columns, -len(path_columns))
    segment_exprs = (
        f"split_part({source_columns[column]}, '/', {index}) AS {column}"
        for index, column in indexed_columns
    )
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(root)
        .selectExpr(
            *segment_exprs,
            "modificationTime",
            "make_valid_utf8(string(content)) AS body",
        )
        .selectExpr("*", "date(try_to_timestamp(day, 'yyyyMMdd')) AS folder_day")
        .filter("folder_day IS NOT NULL")
    )


def read_landing_folder(spark: SparkSession, root: str) -> DataFrame:
    """Read files laid out as `<collector>/<feed>/<yyyyMMdd>/<file name>`.

    `file_id` is a hash of that relative path, so it is stable across runs. The modification time is converted
    to local time in the zone set by the session config `spark.tickmend.collectorTimeZone`, which defaults to UTC.
    """
    time_zone = spark.conf.get(COLLECTOR_TIME_ZONE_KEY, "UTC")
    modified_utc_sql = (
        f"timestampadd(MICROSECOND, unix_micros(modificationTime), {EPOCH})"
    )
    return _read_directory_tree(
        spark, root, "collector", "feed", "day", "file_name"
    ).selectExpr(
        "xxhash64(collector, feed, day, file_name) AS file_id",
        "collector",
        "feed",
        "folder_day AS feed_day",
        "file_name",
        f"convert_timezone('UTC', '{time_zone}', {modified_utc_sql}) AS modified_at",
        "body",
    )


def read_log_folder(spark: SparkSession, root: str) -> DataFrame:
    """Read the lines of files laid out as `<yyyyMMdd>/<stage>.log`. `line_id` increases in line order within a file."""
    return (
        _read_directory_tree(spark, root, "day", "file_name")
        .filter("endswith(file_name, '.log')")
        .selectExpr(
            "*",
            r"posexplode(split(regexp_replace(body, r'\r?\n\z', ''), r'\r?\n')) AS (line_no, line_text)",
        )
        .selectExpr(
            f"shiftleft(xxhash64(day, file_name), {_LINE_BITS}) + line_no AS line_id",
            "folder_day AS log_day",
            "left(file_name, length(file_name) - length('.log')) AS log_stage",
            "line_text",
        )
    )
