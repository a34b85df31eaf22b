"""Column expressions shared by the models and reports, written as Spark SQL."""
