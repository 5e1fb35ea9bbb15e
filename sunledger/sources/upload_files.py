"""Read uploaded CSV files as numbered lines."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sunledger.errors import MissingInputError
from sunledger.functions.metrics import row_count
from sunledger.session import checkpoint
from sunledger.sources import files


def read_upload_lines(spark: SparkSession, upload_dir: str) -> DataFrame:
    """Read `<upload_dir>/<feed>/*.csv` as `file_name`, `line_no`, `feed` and `line_text`.

    Large files are split across tasks. Lines get consecutive IDs within each block, which are converted to
    line numbers within the file using the line counts of the preceding blocks.
    """
    pattern = f"{upload_dir}/*/*.csv"
    if not files.glob_exists(spark, pattern):
        raise MissingInputError(f"No uploads match {pattern}.")
    # Paths are percent-encoded but plus signs are literal, so escape them before decoding.
    path = F.url_decode(
        F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))
    )
    lines_df = checkpoint(
        spark.read.text(pattern).select(
            F.substring_index(path, "/", -2).alias("file_name"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("serial"),
            F.col("value").alias("line_text"),
        )
    )
    blocks_df = lines_df.groupBy("file_name", "block").agg(
        row_count(), F.max("serial").alias("last_serial")
    )
    last_line_no = F.sum("row_count").over(
        Window.partitionBy("file_name").orderBy("block")
    )
    offsets_df = blocks_df.select(
        "file_name", "block", (last_line_no - F.col("last_serial")).alias("shift")
    )
    return lines_df.join(offsets_df, ["file_name", "block"]).select(
        "file_name",
        (F.col("serial") + F.col("shift")).alias("line_no"),
        F.substring_index("file_name", "/", 1).alias("feed"),
        "line_text",
    )
