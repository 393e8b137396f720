"""Forecast plant costs from production for the reference company and its competitors."""
