"""Load season CSV files. The season is only available from the year at the start of each file name."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import concat, format_string, lit, regexp_substr, when

from farelane.sources.csv_files import CsvField, file_name, load_csv

# Maps each CSV header to its output column name and data type.
SEASON_FIELDS = (
    CsvField("Player_ID", "player_id", "bigint"),
    CsvField("Player", "player_name", "string"),
    CsvField("Team", "team", "string"),
    CsvField("Pos", "pos", "string"),
    CsvField("Age", "age", "int"),
    CsvField("Games", "games", "int"),
    CsvField("Minutes", "minutes_played", "int"),
    CsvField("3-10_Pct_Shot", "pct_3_10", "double"),
    CsvField("10-16_Pct_Shot", "pct_10_16", "double"),
    CsvField("16-3P_Pct_Shot", "pct_16_3p", "double"),
    CsvField("3P_Pct_Shot", "pct_3p", "double"),
)


def season_label(name: Column) -> Column:
    """Return a label like '2000-2001' ('1996-97' is a special case), or null unless ``name`` starts with four digits."""
    year = regexp_substr(name, lit(r"\A\d{4}"))
    next_year = format_string("-%04d", year.cast("int") + 1)
    return when(year == "1996", "1996-97").otherwise(concat(year, next_year))


def load_seasons(spark: SparkSession, input_dir: str, rejects_path: str) -> DataFrame:
    """Load valid records from all files, adding ``file`` and ``season``. Write invalid records to ``rejects_path``."""
    records = load_csv(spark, input_dir, SEASON_FIELDS, rejects_path)
    return records.select(
        "file",
        season_label(file_name()).alias("season"),
        *(field.column for field in SEASON_FIELDS)
    )
