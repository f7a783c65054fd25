"""Readers for the raw inputs: trip tables, raw CSV text, archives, zones and business hits."""
