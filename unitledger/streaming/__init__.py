"""Streaming jobs over document event feeds."""
