"""Structured Streaming jobs over the claim change feed and the remittance stream."""
