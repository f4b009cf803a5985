"""Read and write grids as headerless CSV matrices: one file per grid, one line per row, north to south.

In Spark, a grid is a possibly sparse DataFrame of ``grid_r``, ``grid_c`` and a value. Files are
read and written in parallel, and no task collects more than a single grid into one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellcast.functions.grid import WORLD, Grid
from cellcast.functions.numbers import parse_number
from cellcast.sources.files import FILE_PARTITION_COLUMN, claim_output, read_text_files
from cellcast.workspace import repartition_by_keys


def build_series_file_name(prefix: str, number: Column) -> Column:
    """Build a file name in a numbered series, such as ``grid_12.csv``."""
    return F.concat(F.lit(f"{prefix}_"), number.cast("string"), F.lit(".csv")).alias(
        "file_name"
    )


def filter_numbered_files(files: DataFrame, prefix: str, number_col: str) -> DataFrame:
    """Select ``file_text`` from files named exactly ``<prefix>_<n>.csv``, extracting n into ``number_col``."""
    digits = F.regexp_extract("file_name", rf"^\Q{prefix}\E_(0|[1-9][0-9]*)\.csv\z", 1)
    return files.select(digits.try_cast("long").alias(number_col), "file_text").filter(
        F.col(number_col).isNotNull()
    )


def _split_and_pad(text: Column, separator: str, length: int) -> Column:
    """Split a string into exactly ``length`` elements, truncating or padding with empty strings."""
    return F.slice(
        F.concat(
            F.split(text, separator, length + 1), F.array_repeat(F.lit(""), length)
        ),
        1,
        length,
    )


def explode_matrix_lines(files: DataFrame, grid: Grid = WORLD) -> DataFrame:
    """Explode ``file_text`` into one ``line`` per ``grid_r``."""
    lines = F.posexplode(_split_and_pad(F.col("file_text"), r"\r?\n", grid.rows))
    return files.select("*", lines.alias("grid_r", "line")).drop("file_text")


def explode_matrix_fields(files: DataFrame, grid: Grid = WORLD) -> DataFrame:
    """Explode ``file_text`` into one ``field`` per cell, padding truncated files with empty strings."""
    fields = F.posexplode(_split_and_pad(F.col("line"), ",", grid.cols))
    return (
        explode_matrix_lines(files, grid)
        .select("*", fields.alias("grid_c", "field"))
        .drop("line")
    )


def _parse_field_values(fields: DataFrame) -> DataFrame:
    return fields.withColumn("value", parse_number(F.col("field"))).drop("field")


def all_cells(files: DataFrame, grid: Grid = WORLD) -> DataFrame:
    """Parse every cell into a ``value``, which is null unless the field is a finite number."""
    return _parse_field_values(explode_matrix_fields(files, grid))


def parse_nonzero_cells(files: DataFrame, grid: Grid = WORLD) -> DataFrame:
    """Parse mostly zero grids into sparse form, keeping cells whose ``value`` is null or nonzero."""
    cells = _parse_field_values(
        explode_matrix_fields(files, grid).filter(~F.col("field").isin("0", "0.0"))
    )
    return cells.filter(~F.col("value").eqNullSafe(0.0))


def parse_numeric_cells(files: DataFrame, grid: Grid = WORLD) -> DataFrame:
    """Parse mostly empty grids into sparse form, keeping cells with a non-null ``value``."""
    return _parse_field_values(
        explode_matrix_fields(files, grid).filter(F.col("field") != "")
    ).filter(F.col("value").isNotNull())


def _format_csv_field(value: Column) -> Column:
    text = F.coalesce(value.cast("string"), F.lit(""))
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(text.rlike('[,"\r\n]'), quoted).otherwise(text)


def _concat_sparse_entries(
    entries: Column, length: int, fill: str, separator: str
) -> Column:
    """Build a delimited string of ``length`` values from sorted ``(at, text)`` entries, using ``fill`` for gaps.

    Each gap is filled in one step, so the cost scales with the number of entries rather than with ``length``.
    """

    def pad_entry(entry: Column, index: Column) -> Column:
        gap = entry["at"] - F.coalesce(F.get(entries, index - 1)["at"], F.lit(-1)) - 1
        return F.concat(
            F.repeat(F.lit(separator + fill), gap), F.lit(separator), entry["text"]
        )

    last_position = F.coalesce(F.try_element_at(entries, F.lit(-1))["at"], F.lit(-1))
    trailing_padding = F.repeat(F.lit(separator + fill), length - 1 - last_position)
    return F.substr(
        F.concat(F.array_join(F.transform(entries, pad_entry), ""), trailing_padding),
        F.lit(2),
    )


def _collect_sorted_entries(position_col: str, text: Column) -> Column:
    entry = F.when(
        F.col(position_col).isNotNull(),
        F.struct(F.col(position_col).alias("at"), text.alias("text")),
    )
    return F.sort_array(F.collect_list(entry)).alias("entries")


def serialize_matrices(
    cells: DataFrame,
    file_names: DataFrame | None = None,
    fill: str = "",
    grid: Grid = WORLD,
) -> DataFrame:
    """Serialize ``(file_name, grid_r, grid_c, value)`` rows into one ``file_text`` per matrix.

    Nulls are written as empty fields and missing cells as ``fill``. Every ``file_name`` in
    ``file_names`` produces a matrix, even if it has no cells.
    """
    if file_names is not None:
        cells = cells.unionByName(
            file_names.select("file_name"), allowMissingColumns=True
        )
    line = _concat_sparse_entries(F.col("entries"), grid.cols, fill, ",")
    file_text = _concat_sparse_entries(
        F.col("entries"), grid.rows, ",".join([fill] * grid.cols), "\n"
    )
    return (
        repartition_by_keys(cells, "file_name")
        .groupBy("file_name", "grid_r")
        .agg(_collect_sorted_entries("grid_c", _format_csv_field(F.col("value"))))
        .groupBy("file_name")
        .agg(_collect_sorted_entries("grid_r", line))
        .select("file_name", file_text.alias("file_text"))
    )


def write_matrices(matrices: DataFrame, folder: str, name: str) -> DataFrame:
    """Write each matrix to ``<folder>/<name>/file=<file_name>/`` and read the files back."""
    path = claim_output(matrices.sparkSession, folder, name)
    matrices.withColumnRenamed("file_name", FILE_PARTITION_COLUMN).write.mode(
        "overwrite"
    ).partitionBy(FILE_PARTITION_COLUMN).text(path)
    return read_text_files(matrices.sparkSession, path)


def write_layers(
    cells: DataFrame, layers: dict[str, str], folder: str, name: str, grid: Grid = WORLD
) -> DataFrame:
    """Write columns of ``cells`` as separate matrices; ``layers`` maps file names to column names."""
    values_by_file = F.create_map(
        *(
            expr
            for file_name, col_name in layers.items()
            for expr in (F.lit(file_name), F.col(col_name).cast("string"))
        )
    )
    unpivoted_cells = cells.select(
        "grid_r", "grid_c", F.explode(values_by_file).alias("file_name", "value")
    )
    return write_matrices(serialize_matrices(unpivoted_cells, grid=grid), folder, name)
