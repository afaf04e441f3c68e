"""Column-level building blocks shared by all operators (JVM-side expressions only)."""
