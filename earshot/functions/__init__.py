"""Column expressions for text, dates and JSON. All of them run inside the JVM."""
