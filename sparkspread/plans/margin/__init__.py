"""Integrated margin: revenue and costs as a long-format table, and as a wide-format table for modelling."""
