"""Read directories of exported or fetched files into the schemas of the matching source tables.

Pass ``spark.read`` as ``reader`` for a batch read, or ``spark.readStream`` to stream new files.
Each file is one worksheet or feed document and is read as one row, so work is parallelized across files.
"""

import datetime

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from kronefolio.schemas import TRADES
from kronefolio.sinks.scratch import materialize
from kronefolio.sources.sheets import read_sheet

Reader = DataFrameReader | DataStreamReader


def trade_sheet_folder(reader: Reader, folder: str) -> DataFrame:
    """Read trade exports stored as ``<folder>/<YYYY-MM-DD>/<sheet id>.csv``."""
    return _parse_trade_files(_files(reader, folder, "csv"))


def latest_trade_sheets(spark: SparkSession, folder: str) -> DataFrame:
    """Parse and materialize the latest export of each sheet, using the layout of :func:`trade_sheet_folder`.

    Files are selected by path, so older exports are never opened and an empty latest export still supersedes them.
    """
    files_df = _files(spark.read, folder, "csv")
    exports = []
    for path in files_df.inputFiles():
        day, name = path.split("/")[-2:]
        try:
            exports.append(
                (
                    datetime.datetime.strptime(day, "%Y-%m-%d"),
                    int(name.partition(".")[0]),
                    f"{day}/{name}",
                )
            )
        except ValueError as error:
            raise ValueError(
                f"cannot read an export day and a sheet id from {path}"
            ) from error
    latest_paths = {
        sheet_id: path_suffix for _, sheet_id, path_suffix in sorted(exports)
    }
    latest_df = files_df.filter(
        F.substring_index("path", "/", -2).isin(list(latest_paths.values()))
    )
    return materialize(_parse_trade_files(latest_df), "latest-exports")


def worksheet_folder(reader: Reader, folder: str) -> DataFrame:
    """Read the asset or strategy sheet exports in a directory. ``exported_at`` is the file modification time."""
    return _files(reader, folder, "csv").selectExpr(
        "xxhash64(path) AS file_id", "written_at AS exported_at", "body"
    )


def rate_feed_folder(reader: Reader, folder: str) -> DataFrame:
    """Read ``<folder>/daily/*.xml`` and ``<folder>/history/*.xml``. ``fetched_at`` is the file modification time."""
    return _files(reader, folder, "xml").selectExpr(
        "xxhash64(path) AS doc_id", "parent AS feed", "written_at AS fetched_at", "body"
    )


def _files(reader: Reader, folder: str, extension: str) -> DataFrame:
    files_df = reader.text(
        folder,
        wholetext=True,
        pathGlobFilter=f"*.{extension}",
        recursiveFileLookup=True,
    )
    return files_df.selectExpr(
        "_metadata.file_path AS path",
        "split_part(_metadata.file_path, '/', -2) AS parent",
        "substring_index(_metadata.file_name, '.', 1) AS stem",
        "timestampadd(MICROSECOND, unix_micros(_metadata.file_modification_time), TIMESTAMP_NTZ '1970-01-01')"
        " AS written_at",
        "value AS body",
    )


def _parse_trade_files(files_df: DataFrame) -> DataFrame:
    exports_df = files_df.select(
        _require_path_value(F.col("stem").try_cast("bigint"), "a sheet id").alias(
            "sheet_id"
        ),
        _require_path_value(F.col("parent").try_cast("date"), "an export day").alias(
            "exported_on"
        ),
        "body",
    )
    return read_sheet(exports_df, TRADES.names)


def _require_path_value(value: Column, description: str) -> Column:
    return F.coalesce(
        value,
        F.raise_error(F.concat(F.lit(f"cannot read {description} from "), "path")),
    )
