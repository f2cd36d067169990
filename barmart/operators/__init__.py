"""Storage-agnostic DataFrame operators."""
