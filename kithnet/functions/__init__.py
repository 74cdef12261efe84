"""Column expressions for ids, ages, timestamps and list formatting, all evaluated in the JVM."""
