"""Operators that prepare text collections for training language models.

Each module is one operator on a DataFrame of documents; ``queries`` applies
them to the tables of a folder. Nothing else in the library imports this
package.
"""
