"""Column expressions shared by all gridqc operators."""
