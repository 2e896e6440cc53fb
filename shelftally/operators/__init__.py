"""Generic DataFrame operators, independent of any mart table or column."""
