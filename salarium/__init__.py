"""salarium: payroll cleaning, modelling and analysis on Spark DataFrames.

Raw payroll text (one line per employee, positions and gross pay as free text)
is typed, keyed and split into roles, then analysed with operators built from
Spark's own expressions, joins, aggregates and windows.
"""

__version__ = "0.1.0"
