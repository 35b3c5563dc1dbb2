"""Generic DataFrame operators that take column names and are independent of any specific table."""
