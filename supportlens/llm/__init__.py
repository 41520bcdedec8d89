"""Training-data preparation: de-duplication, decontamination, filters, scans, counts and mixing.

Nothing else in the library imports this package; it reads only the general
session helpers.
"""
