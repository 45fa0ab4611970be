"""Column expressions. All but the similarity score run inside the JVM."""
