"""Operators that turn a raw corpus into training data for language models.

Row-wise scoring and encoding operators return every input row with their output columns added.
Input columns with the same names are overwritten, as with ``withColumn``. Operators that compare
rows return only the id and their output columns. The rest of the library does not depend on
this package.
"""
