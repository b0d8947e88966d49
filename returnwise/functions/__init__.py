"""Column-expression builders shared by the jobs (all built-in, JVM-side)."""
