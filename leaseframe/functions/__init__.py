"""Column expressions for the leasing rules. All are row-level and run natively in the JVM."""
