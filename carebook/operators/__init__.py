"""DataFrame-to-DataFrame operators.  Each takes and returns DataFrames and
triggers no job unless its docstring says so."""
