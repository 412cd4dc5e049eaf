"""Column expressions shared by all jobs. All run in the JVM, without Python UDFs."""
