"""Generic load, data quality and analysis operators, parameterized by table and column names."""
