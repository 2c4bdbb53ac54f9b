"""Readers that turn raw exports (HTML pages, workbooks, a database table) into DataFrames."""
