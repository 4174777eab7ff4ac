"""lapwise: motor-racing timing analytics on Spark.

Every operator is a DataFrame -> DataFrame function over all sessions and
drivers at once.  ``session_key`` leads every grouping key, request arguments
are columns, and a single-driver answer is a filter on the result.
"""

__version__ = "0.1.0"
