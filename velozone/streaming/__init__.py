"""Incremental versions of the visit counts over trip files as they arrive."""
