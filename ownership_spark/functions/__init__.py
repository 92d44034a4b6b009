"""Column-level building blocks: text cleaning, dates, identifiers and classifiers."""
