"""Column expressions for the text, number and date formats of the sources. None of them raises on bad input."""
