"""Column expressions and distribution functions used by the operators."""
