"""Column expressions for dates, money, numbers and text. All of them run inside the JVM."""
