"""DataFrame operators: each takes DataFrames and parameters and returns a DataFrame.

None of them performs an action; they compose into plans that Catalyst
optimises as a whole.
"""
