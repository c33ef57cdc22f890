"""Table validation, column profiles and distributions."""
