"""Parse readings from manually created CSV files whose headers vary in column order, case and whitespace.

Spark's CSV reader applies one header to all files. These files are instead loaded as text into a ``content`` column
that starts with the header, and each line is parsed against its own file's header. :func:`read_files` splits long
files into several such chunks.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from presstrace.config import DEFAULT_CONFIG
from presstrace.functions.evaluation import evaluate_once
from presstrace.functions.instants import floor_div
from presstrace.functions.text import clean_name, clean_text
from presstrace.operators.cleaning import REQUIRED_COLUMNS
from presstrace.operators.ordered import preceding_frame
from presstrace.schema import READING_SCHEMA
from presstrace.workspace import checkpoint

# Matches a cell and its trailing comma. Quoted cells may contain commas and doubled quotes.
_CELL_PATTERN = r'("(?:[^"]++|"")*+"|[^,]*+),'
# Valid numeric formats. A cast alone would also accept strings such as 1d or 0x1p3.
_NUMBER_PATTERN = (
    r"(?i)^\s*[+-]?(?:(?:\d++\.?\d*+|\.\d++)(?:e[+-]?\d++)?|inf|infinity)\s*$"
)
# Parse lines in blocks of this size so that one very large file does not cause a straggler task.
_LINES_PER_BLOCK = 2048
_SKIPPED_LINES_COLUMN = "skipped_lines"


def read_files(
    spark: SparkSession, path: str, section_lines: int = _LINES_PER_BLOCK
) -> DataFrame:
    """Read ``path`` recursively in chunks of at most ``section_lines`` lines to avoid holding whole files in memory.

    Each chunk has ``file_name``, ``file_id`` (a hash of the name) and ``content`` (the file's header followed by the
    chunk's lines). ``skipped_lines`` is the number of lines between the header and the start of the chunk.
    """
    lines_df = spark.read.text(path, lineSep="\n", recursiveFileLookup=True).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("row"),
        "value",
    )
    keys = ["file_name", "split", "section"]
    sorted_lines = F.sort_array(F.collect_list(F.struct("row", "value")))["value"]
    numbered_df = lines_df.withColumn("section", floor_div(F.col("row"), section_lines))
    chunks_df = checkpoint(numbered_df.groupBy(*keys).agg(sorted_lines.alias("lines")))

    preceding_window = preceding_frame(
        Window.partitionBy("file_name").orderBy("split", "section")
    )
    metadata_df = chunks_df.select(
        *keys, F.size("lines").alias("size"), F.get("lines", 0).alias("top")
    ).select(
        *keys,
        F.sum("size").over(preceding_window).alias("before"),
        F.first("top").over(preceding_window).alias("head"),
    )
    return chunks_df.join(metadata_df, keys).select(
        F.xxhash64("file_name").alias("file_id"),
        "file_name",
        F.concat_ws("\n", "head", "lines", F.lit("")).alias("content"),
        F.coalesce(F.col("before") - 1, F.lit(0)).alias(_SKIPPED_LINES_COLUMN),
    )


def check_headers(
    files_df: DataFrame, renames: Mapping[str, str] = DEFAULT_CONFIG.renames
) -> DataFrame:
    """Validate headers, adding ``header`` (normalised column names) and ``problem`` (the rejection reason, if any)."""

    def normalise_column_name(cell: Column) -> Column:
        name = mapped_name = clean_text(
            F.regexp_replace(_unquote(cell), r"(?U)^\s+|\s+$", "")
        )
        for old, new in renames.items():
            mapped_name = F.when(name == clean_name(old), new).otherwise(mapped_name)
        return mapped_name

    first_line = F.regexp_replace(F.substring_index("content", "\n", 1), r"\r\z", "")
    headers_df = files_df.withColumn(
        "header",
        evaluate_once(F.transform(_split_cells(first_line), normalise_column_name)),
    )
    missing_columns = F.array_except(F.lit(list(REQUIRED_COLUMNS)), "header")
    rejection_reason = (
        F.when(F.isnull("content") | (F.col("content") == ""), "empty file")
        .when(
            F.size(F.array_distinct("header")) < F.size("header"),
            "repeated column name",
        )
        .when(
            F.size(missing_columns) > 0,
            F.concat(F.lit("missing columns: "), F.array_join(missing_columns, ", ")),
        )
    )
    checked_df = headers_df.withColumn("problem", rejection_reason)
    return (
        checked_df
        if _SKIPPED_LINES_COLUMN in files_df.columns
        else checked_df.withColumn(_SKIPPED_LINES_COLUMN, F.lit(0))
    )


def rejected_files(checked_df: DataFrame) -> DataFrame:
    """Return one row for each file that failed :func:`check_headers`, without its content."""
    return checked_df.filter(
        F.isnotnull("problem") & (F.col(_SKIPPED_LINES_COLUMN) == 0)
    ).drop("content", _SKIPPED_LINES_COLUMN)


def parse_lines(checked_df: DataFrame) -> DataFrame:
    """Parse the files that passed :func:`check_headers` into one row per data line.

    Each row has the file's metadata columns, ``line_no``, the raw ``line``, the reading columns (with time still a
    string), and ``problem``, which is ``wrong_cell_count`` if the cell count differs from the header's. Empty cells
    and non-numeric IDs or values become null.
    """
    metadata_cols = [
        name
        for name in checked_df.columns
        if name not in ("content", "header", "problem")
    ]
    positions = {
        f"place_{name}": F.array_position("header", name).cast("int") - 1
        for name in READING_SCHEMA.names
    }
    text = F.regexp_replace("content", r"\r?\n\z", "")
    lines_df = (
        checked_df.filter(F.isnull("problem"))
        .withColumns(positions | {"width": F.size("header")})
        .select(
            *metadata_cols,
            "width",
            *positions,
            F.posexplode(F.split(text, r"\r?\n")).alias("index", "line"),
        )
        .filter(F.col("index") > 0)
        .repartition(*metadata_cols, floor_div(F.col("index"), _LINES_PER_BLOCK))
        .withColumn("cells", evaluate_once(_split_cells(F.col("line"))))
    )
    cells = {
        name: F.nullif(_unquote(F.get("cells", F.col(f"place_{name}"))), F.lit(""))
        for name in READING_SCHEMA.names
    }
    cells["run_uuid"] = cells["run_uuid"].try_cast("bigint")
    cells["robot_id"] = cells["robot_id"].try_cast("bigint")
    cells["value"] = F.when(
        cells["value"].rlike(_NUMBER_PATTERN), cells["value"].try_cast("double")
    )
    return lines_df.select(
        *(name for name in metadata_cols if name != _SKIPPED_LINES_COLUMN),
        (F.col(_SKIPPED_LINES_COLUMN) + F.col("index") + 1).alias("line_no"),
        "line",
        F.when(F.size("cells") != F.col("width"), "wrong_cell_count").alias("problem"),
        *(cell.alias(name) for name, cell in cells.items()),
    )


def _split_cells(line: Column) -> Column:
    quote_aware_split = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_CELL_PATTERN)
    )
    return F.when(line.contains('"'), quote_aware_split).otherwise(F.split(line, ","))


def _unquote(cell: Column) -> Column:
    unquoted = F.replace(
        cell.substr(F.lit(2), F.length(cell) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(cell.like('"%"'), unquoted).otherwise(cell)
