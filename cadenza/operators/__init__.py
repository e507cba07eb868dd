"""Generic operators, parameterised by column names, keys and k."""
