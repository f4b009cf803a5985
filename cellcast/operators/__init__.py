"""Table operators: DataFrame transformations parameterized by column name."""
