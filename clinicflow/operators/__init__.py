"""Lazy DataFrame -> DataFrame operators: validation, cleaning and reports."""
