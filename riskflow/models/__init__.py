"""Fitting, packaging, applying and explaining classifiers."""
