"""Column expressions for string validation, date arithmetic, exact rounding and templating."""
