"""Column -> Column expressions. Every function here stays inside the JVM (no Python UDFs)."""
