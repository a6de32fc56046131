"""Column expressions used inside the operators; all run JVM-side."""
