"""End-to-end jobs that take input paths and an output directory."""
