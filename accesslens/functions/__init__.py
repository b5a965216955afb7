"""Column expressions for the fields of an access log. All of them run inside the JVM."""
