"""Column expressions for the values found in click logs and task journals."""
