"""Column expressions for timestamps, titles, genres and ratings. All run natively in the JVM."""
