"""Landing zone for trips and payments, which arrive as unvalidated JSON strings."""
