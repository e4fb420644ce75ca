"""Data quality: source constraint checks, quarantine, and batch-to-CDC reconciliation."""
