"""Column expressions for object keys, dates, CSV text and records. All run natively in the JVM."""
