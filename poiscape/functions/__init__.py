"""Column expressions used by the operators. All of them run natively in the JVM."""
