"""Change data capture (CDC): parse raw messages into typed transactions and card history."""
