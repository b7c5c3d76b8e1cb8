"""Preparing text and vectors for model training: cleaning, de-duplication, mixing and encoding.

Each module holds one operator, a DataFrame -> DataFrame function, and the job that applies it to a
folder of tables. Nothing outside this subpackage depends on it.
"""
