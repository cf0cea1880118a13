"""Column expressions. All run inside the JVM, and none fails on bad input under ANSI mode."""
