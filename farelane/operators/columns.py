"""Helpers for selecting, renaming and transforming DataFrame columns."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, expr


def quoted(name: str) -> str:
    """Quote a column name with backticks, so that dots, dashes and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def select_columns(
    df: DataFrame, wanted: Sequence[str], required: Sequence[str] = ()
) -> DataFrame:
    """Select the ``wanted`` and ``required`` columns, ignoring case. Missing ``wanted`` columns become null strings."""
    available = {name.lower(): quoted(name) for name in df.columns}
    if missing := [name for name in required if name.lower() not in available]:
        raise ValueError(
            f"Missing column {', '.join(missing)}; the source has {', '.join(df.columns)}"
        )
    return df.selectExpr(
        *(
            f"{available.get(name.lower(), 'cast(null as string)')} as {quoted(name)}"
            for name in [*wanted, *required]
        )
    )


def rename_and_reorder(
    df: DataFrame, renames: Mapping[str, str], leading_cols: Sequence[str]
) -> DataFrame:
    """Apply ``renames``, keeping unmapped columns, then move any ``leading_cols`` that exist to the front."""
    renamed = df.toDF(*(renames.get(name, name) for name in df.columns))
    positions = {name: position for position, name in enumerate(leading_cols)}
    return renamed.select(
        *map(
            quoted,
            sorted(
                renamed.columns, key=lambda name: positions.get(name, len(positions))
            ),
        )
    )


def explode_structs(structs: Iterable[str]) -> Column:
    """Build a ``select`` expression that emits one row per SQL ``struct(...)``, with its fields as columns."""
    return expr(f"inline(array({', '.join(structs)}))")


def prevent_inlining(expensive_expr: Column) -> Column:
    """Wrap a ``select`` or ``withColumn`` expression so that downstream filters don't re-evaluate it.

    Spark inlines a plain column's expression into every filter on it, but does not inline through a generator.
    """
    return explode(array(expensive_expr))


def fill_with_zero(df: DataFrame) -> DataFrame:
    """Replace null and NaN in numeric columns with 0, and null in string columns with '0'."""
    return df.fillna(0).fillna("0")
