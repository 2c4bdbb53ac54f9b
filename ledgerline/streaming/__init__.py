"""Incremental versions of staging, invoice loading and delivery coverage.

Each job reads new files from a folder as a stream, keeps its progress in a
checkpoint folder and writes idempotently, so it can stop at any point and
resume without losing or repeating rows.
"""
