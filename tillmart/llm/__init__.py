"""Operators that prepare LLM training data. The rest of the project does not depend on them.

Each operator reads only the input columns listed in its docstring. Other columns do not affect
it, regardless of their names.
"""
