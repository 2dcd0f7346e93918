"""Operators that turn a crawled document corpus into training data.

Each module holds one operator as functions of DataFrames and one query that
applies it to the whole ``documents`` table of a folder.
"""
