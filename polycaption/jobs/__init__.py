"""End-to-end jobs from input paths to output directories, run with ``python -m polycaption``."""
