"""Column expressions. All use built-in Spark functions and behave the same with ANSI on or off."""
