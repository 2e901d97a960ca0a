"""Geospatial inputs for delivery planning."""
