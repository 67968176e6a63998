"""Column expressions shared by the operators. All run natively in the JVM, with no Python UDFs."""
