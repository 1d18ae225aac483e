"""Column expressions shared by the jobs.  Everything here is a built-in Spark
expression, so it runs inside whole-stage code generation."""
