"""Column expressions. All are built-ins and hold under any time zone and ANSI setting."""
