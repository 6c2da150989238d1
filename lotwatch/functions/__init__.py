"""Column expressions for numbers, text and planar geometry. All of them run in the JVM."""
