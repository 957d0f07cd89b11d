"""Row-level logic, written as Spark SQL expressions."""
