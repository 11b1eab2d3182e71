"""Reading and writing the project's tables and CSV files."""
