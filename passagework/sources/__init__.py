"""Readers and writers for report files, chunk files, vector tables and logs."""
