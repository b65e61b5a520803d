"""Column expressions for parsing and cleaning raw card exports. All run natively in the JVM."""
