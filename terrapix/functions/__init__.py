"""Column-level building blocks: quality bits, band arithmetic, keys, geometry and codecs."""
