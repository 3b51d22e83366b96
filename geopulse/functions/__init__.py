"""Scalar column expressions: parsing, calendar fields and text normalisation."""
