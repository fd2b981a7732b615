"""Column expressions that run in the JVM and are independent of tables and storage."""
