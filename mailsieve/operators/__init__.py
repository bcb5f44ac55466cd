"""Operators over DataFrames: extraction, validation, lists, DNS checks, publishing, curation and
screening."""
