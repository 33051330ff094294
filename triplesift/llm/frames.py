"""DataFrame helpers for passing input columns through without name collisions, and for sampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triplesift.functions.numeric import hash_uniform


def stash_columns(rows: DataFrame, /, **working_cols: Column | str) -> DataFrame:
    """Rename the columns of ``rows`` to ``_0``, ``_1`` and so on, and add the working columns."""
    stashed_names = (f"_{index}" for index in range(len(rows.columns)))
    exprs = (
        F.col(value) if isinstance(value, str) else value
        for value in working_cols.values()
    )
    aliased_cols = (value.alias(name) for name, value in zip(working_cols, exprs))
    return rows.select("*", *aliased_cols).toDF(*stashed_names, *working_cols)


def stashed_column(original_df: DataFrame, name: str) -> Column:
    """Return the column that :func:`stash_columns` renamed from ``name``.

    Referencing it directly avoids shuffling a second copy of the column.
    """
    return F.col(
        f"_{[col_name.lower() for col_name in original_df.columns].index(name)}"
    )


def restore_columns(
    stashed_df: DataFrame, original_df: DataFrame, /, **outputs: Column | str
) -> DataFrame:
    """Undo :func:`stash_columns`. Each output replaces the column of that name or is appended."""
    output_cols = {
        name.lower(): (F.col(value) if isinstance(value, str) else value).alias(name)
        for name, value in outputs.items()
    }
    restored_cols = [
        output_cols.get(name.lower(), F.col(f"_{index}").alias(name))
        for index, name in enumerate(original_df.columns)
    ]
    original_names = {name.lower() for name in original_df.columns}
    return stashed_df.select(
        *restored_cols,
        *(value for name, value in output_cols.items() if name not in original_names),
    )


def expand_struct(rows: DataFrame, struct: Column) -> DataFrame:
    """Add each field of a struct as a column."""
    stashed_df = stash_columns(rows, result=struct)
    field_names = stashed_df.schema["result"].dataType.names
    return restore_columns(
        stashed_df, rows, **{name: F.col("result")[name] for name in field_names}
    )


def bounded_sample(rows: DataFrame, most: int, seed: int = 0) -> DataFrame:
    """Sample up to ``most`` distinct rows by hash, or all of them if the table is no larger.

    Rows are pre-filtered because a limit alone would collect ``most`` rows from every partition.
    """
    sample_key = hash_uniform(*rows.columns, seed=seed)
    return (
        rows.filter(sample_key * rows.count() < 2 * most)
        .distinct()
        .orderBy(sample_key)
        .limit(most)
    )
