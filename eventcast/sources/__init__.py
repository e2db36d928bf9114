"""Typed table scans and parsers for landed API payloads."""
