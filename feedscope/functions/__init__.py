"""Column expressions that stay inside the JVM (no Python in the plan)."""
