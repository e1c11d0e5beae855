"""Column expressions shared by the table builders (all JVM-side built-ins)."""
