"""Structured Streaming jobs over the page store and club rows, with restartable sinks."""
