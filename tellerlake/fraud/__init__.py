"""Fraud detection: the three core rules, additional patterns, and alert investigation."""
