"""Shared column expressions. All of them run natively in the JVM, without Python UDFs."""
