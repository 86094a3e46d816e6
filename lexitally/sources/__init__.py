"""Readers: landing tables, the folder at a point in time, cleaning lists and text folders."""
