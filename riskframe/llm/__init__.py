"""Operators for preparing text corpora for language-model training.

Each module holds one operator with a general interface and one job function taking
``(spark, data_root)``.  Nothing else in the library imports this subpackage.
"""
