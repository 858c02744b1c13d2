"""Operators that turn a large text corpus into training data.

Each module holds one operator: a general function on DataFrames, and a job that
applies it to the whole tables of a folder.  Nothing outside this subpackage
imports it.
"""
