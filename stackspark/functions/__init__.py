"""Column expressions and Arrow/numpy kernels shared by the operators."""
