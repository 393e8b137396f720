"""Exploratory analysis of the wide table: margins, outliers and the correlation between cost and production."""
