"""Domain-agnostic DataFrame operators. Keys and rules are passed as arguments."""
