"""Readers for raw lines, quote files, archives, delimited files, bars and watchlists."""
