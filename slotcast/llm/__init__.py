"""Operators that turn crawled text into training data.

Each module holds one operator; `queries` applies each of them to its table.
"""
