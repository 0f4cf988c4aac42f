"""End-to-end jobs composed from operators, over a folder of input tables."""
