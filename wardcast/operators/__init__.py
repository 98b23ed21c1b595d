"""Reusable DataFrame operators for binary classification datasets.

Feature, key and grouping columns are passed as arguments. The ``label`` column holds the 0/1
target, and the ``score`` column holds the predicted probability of the positive class.
"""
