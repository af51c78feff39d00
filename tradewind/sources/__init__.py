"""Readers: delivered text files, raw trade lines and earlier report output."""
