"""End-to-end jobs composed from gridqc operators."""
