"""Column -> Column building blocks: text cleaning, parsing, fill rates and rounding."""
