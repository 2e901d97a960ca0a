"""Simple single-step extracts from the bronze tables."""
