"""Generic DataFrame transformations, parameterised by key and measure columns."""
