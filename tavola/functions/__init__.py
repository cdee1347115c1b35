"""Column expressions shared by the analyses; all run inside Spark's generated code."""
