"""Sources: parse landed API pages, statement replies, archives and outside results into tables."""
