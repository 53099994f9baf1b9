"""Reusable DataFrame transformations: decoding, versioning, window functions, joins and graphs."""
