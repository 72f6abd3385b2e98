"""Column expressions. All run in the JVM and ignore the session's ANSI mode and time zone."""
