"""Column expressions for the source's text, number and date formats. All run in the JVM."""
