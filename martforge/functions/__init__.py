"""Column expressions: scalar rules of the mart and the standard sales measures."""
