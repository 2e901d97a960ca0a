"""Schema-agnostic DataFrame operations designed to handle key skew."""
