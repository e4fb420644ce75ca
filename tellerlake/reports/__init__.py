"""Activity reports for cards, accounts, customers and terminals."""
