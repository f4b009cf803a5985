"""Country indicators: wide tables with one row per indicator and country, and one column ``y<year>`` per year."""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellcast.functions.columns import array_of, require_columns
from cellcast.functions.numbers import (
    finite_or_null,
    is_finite,
    parse_integer,
    parse_number,
)
from cellcast.operators.joins import union_by_name
from cellcast.sources.csv import read_csv_as_text

INDICATORS_TABLE = "country_indicators"

# Maps each output column to its source indicator name.
INDICATORS = {"gdp": "gdp_per_capita", "pop_density": "pop_density"}
BASE_YEAR = 2000


def get_available_years(indicators: DataFrame) -> list[int]:
    """Return the years that have a ``y<year>`` column, in ascending order."""
    return sorted(
        int(name[1:]) for name in indicators.columns if re.fullmatch(r"y\d{4}", name)
    )


def read_indicator_files(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """Read one wide CSV file per indicator, normalizing headers such as ``Country Code`` and ``2000``."""

    def read_indicator(indicator: str, path: str) -> DataFrame:
        raw_df = read_csv_as_text(spark, path)
        raw_df = raw_df.toDF(
            *(
                f"y{name}" if name.isdigit() else name.replace(" ", "_")
                for name in raw_df.columns
            )
        )
        require_columns(raw_df, ["country_code"])
        line_id = (
            parse_integer(F.col("line_id"))
            if "line_id" in raw_df.columns
            else F.monotonically_increasing_id()
        )
        year_cols = [
            parse_number(F.col(f"y{year}")).alias(f"y{year}")
            for year in get_available_years(raw_df)
        ]
        return raw_df.select(
            line_id.alias("line_id"),
            F.lit(indicator).alias("indicator_name"),
            "country_code",
            *year_cols,
        )

    return union_by_name(
        read_indicator(indicator, path) for indicator, path in paths.items()
    )


def _pivot_latest_indicators(indicators: DataFrame, value: Column) -> DataFrame:
    """Pivot indicators to one row per country code. Deduplicate by highest ``line_id``, even if its value is null."""
    latest_values = [
        F.max_by(
            value, F.when(F.col("indicator_name") == indicator, F.col("line_id"))
        ).alias(column)
        for column, indicator in INDICATORS.items()
    ]
    return indicators.groupBy("country_code").agg(*latest_values)


def get_indicators_for_year(indicators: DataFrame, year: int = BASE_YEAR) -> DataFrame:
    """Return ``gdp`` and ``pop_density`` per ``country_code`` for a year. Fail fast if its column is missing."""
    require_columns(indicators, [f"y{year}"])
    return _pivot_latest_indicators(indicators, finite_or_null(F.col(f"y{year}")))


def with_indicators_as_of_year(
    df: DataFrame, indicators: DataFrame, as_of_year: Column
) -> DataFrame:
    """Add each indicator's latest known value in or before ``as_of_year``, as a struct of ``value`` and ``year``."""
    observations = array_of(
        f"named_struct('year', {year}, 'value', y{year})"
        for year in get_available_years(indicators)
    )
    history_df = _pivot_latest_indicators(
        indicators, F.filter(observations, lambda obs: is_finite(obs.value))
    )
    latest_values = {
        column: F.try_element_at(
            F.filter(column, lambda obs: obs.year <= as_of_year), F.lit(-1)
        )
        for column in INDICATORS
    }
    return df.join(history_df, "country_code", "left").withColumns(latest_values)
