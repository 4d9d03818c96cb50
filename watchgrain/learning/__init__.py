"""Machine learning models for keywords, contracts and users.

Each model trains only on data before a cutoff month or day, so that later data can be held out for
evaluation.
"""
