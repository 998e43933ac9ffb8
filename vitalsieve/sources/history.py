"""CSV exports of historical readings: a header, an unnamed row index and one record per line."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    from_csv,
    inline,
    monotonically_increasing_id,
    when,
)

from vitalsieve.operators.groups import attach
from vitalsieve.operators.ordering import number_rows
from vitalsieve.operators.screening import nullify_missing_tokens
from vitalsieve.schema import to_ddl
from vitalsieve.workspace import pin

# The named columns of the standard export, in header order.
EXPORT_COLUMNS = tuple(
    "id,date,hour,temperature,battery,calories,distance,workout,bpm,steps,"
    "spo2,sleep_minutes,age,gender,bmi,mood,ecg_flag,remark".split(",")
)

_WELL_QUOTED_FIELD = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
# Quotes are escaped by doubling. Without the second option, the parser drops NUL characters.
_CSV_OPTIONS = {"escape": '"', "charToEscapeQuoteEscaping": '"'}


@dataclass(frozen=True)
class CsvExport:
    """The raw lines (``file_no``, ``line_no``, ``line_text``) and column names of a CSV export."""

    lines: DataFrame
    columns: Sequence[str] = EXPORT_COLUMNS

    def records(self) -> DataFrame:
        """Parse each record into its position, ``row_index`` and string fields (null if missing)."""
        csv_schema = to_ddl(dict.fromkeys(["row_index", *self.columns], "string"))
        # Use a generator to parse each line once; otherwise every downstream filter reparses it.
        fields = inline(array(from_csv("line_text", csv_schema, _CSV_OPTIONS)))
        is_record = self._has_all_fields() & (
            col("line_text") != ",".join(["", *self.columns])
        )
        records = self.lines.filter(is_record).select("file_no", "line_no", fields)
        row_index = col("row_index")
        return nullify_missing_tokens(records, self.columns).withColumn(
            "row_index", when(row_index.rlike(r"^\d+\z"), row_index.try_cast("bigint"))
        )

    def broken_lines(self) -> DataFrame:
        """Return malformed lines: those with invalid quoting or the wrong number of fields."""
        return self.lines.filter(~self._has_all_fields())

    def _has_all_fields(self) -> Column:
        remaining_fields = f"(?:,{_WELL_QUOTED_FIELD}){{{len(self.columns)}}}+"
        return col("line_text").rlike(rf"^{_WELL_QUOTED_FIELD}{remaining_fields}\z")


def read_export_files(spark: SparkSession, path: str) -> CsvExport:
    """Read the CSV files under ``path`` as one export. All files must have the same header."""
    raw_lines = spark.read.text(path)
    header = raw_lines.first()
    if header is None or not header.value.startswith(","):
        raise ValueError(
            f"{path} must start with a header whose first column is an unnamed index"
        )
    lines = pin(
        raw_lines.select(
            col("value").alias("line_text"),
            col("_metadata.file_path").alias("file"),
            col("_metadata.file_block_start").alias("split"),
            monotonically_increasing_id().alias("serial"),
        )
    )
    splits = lines.groupBy("file", "split").agg(
        count("*").alias("size"), F.max("serial").alias("last_serial")
    )
    last_line = F.sum("size").over(Window.partitionBy("file").orderBy("split"))
    offsets = pin(
        splits.select("file", "split", (last_line - col("last_serial")).alias("shift"))
    )
    file_numbers = number_rows(
        offsets.select("file").distinct(), ["file"], "file_no", start=1
    )
    numbered_lines = attach(
        lines, offsets.join(file_numbers, "file"), ["file", "split"]
    ).select("file_no", (col("serial") + col("shift")).alias("line_no"), "line_text")
    return CsvExport(numbered_lines, header.value.split(",")[1:])
