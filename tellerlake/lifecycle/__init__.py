"""Eligibility checks and deactivation for cards, accounts, customers and terminals."""
