"""Structured Streaming over the revenue topic, and the weekly publishing feed."""
