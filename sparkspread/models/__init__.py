"""Regression models for plant cost.

Each model is a function that takes training rows, rows to score and feature names. It fits the label column
`cost` and returns the scored rows with a `prediction` column, which is null if the training set is
empty.
"""

LABEL = "cost"
PREDICTION = "prediction"
