"""Column expressions that stay inside the JVM (no Python per row)."""
