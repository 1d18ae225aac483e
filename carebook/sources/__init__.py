"""Readers and writers for the project tables and the file, workbook, JDBC and
endpoint formats the billing and payroll exports arrive in."""
