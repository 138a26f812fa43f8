"""Column expressions for feed timestamps, numbers, names and text. All of them run natively in the JVM."""
