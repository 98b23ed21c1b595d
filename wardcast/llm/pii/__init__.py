"""Detects and redacts personally identifiable information (PII) using only DataFrame functions.

High-recall patterns generate candidate spans (``candidates``). Each gets binary features for its
format and context (``features``), boosted trees predict a probability from them (``boosting``),
and a calibrated threshold for each PII kind selects the spans to redact (``detection``).
"""
