"""Audience, traffic and data quality reports built from scores, histories and hits."""
