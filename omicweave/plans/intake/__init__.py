"""Validate and parse incoming files in bulk, using each file's own header.

The jobs take a DataFrame of lines: ``folder``, ``file_name``, ``line_no`` (1-based) and ``line_text``.
"""
