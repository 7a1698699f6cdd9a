"""Readers and writers for lake tables, workbooks, databases, monthly reports and stored tables."""
