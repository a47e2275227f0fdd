"""Column expressions for JSON strings, timestamps and names. All of them run in the JVM."""
