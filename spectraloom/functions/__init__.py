"""Column expressions, and the Arrow helpers for the few steps that run NumPy inside tasks."""
