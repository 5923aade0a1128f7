"""Jobs that prepare text corpora for language-model training.

Each module holds one operator (a function over DataFrames) and the query that applies it
to a whole table. Nothing else in the library imports this package.
"""
